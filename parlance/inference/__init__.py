"""Model providers and the UDFs that call them."""

from parlance.inference.models import (ChatModel, DigestChatModel, DigestEmbeddingModel,
                                       EmbeddingModel, HostedChatModel, HostedEmbeddingModel)
from parlance.inference.udfs import chat_column, embed_column

__all__ = ["ChatModel", "EmbeddingModel", "DigestChatModel", "DigestEmbeddingModel",
           "HostedChatModel", "HostedEmbeddingModel", "chat_column", "embed_column"]
