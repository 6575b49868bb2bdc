"""Writers: the search-index bulk sink and its transports."""
