"""Finding secrets in text without the usual false alarms.

Long strings that could be keys or tokens are candidates.  A random forest, trained
on findings labelled true or false, judges each by its length, its character
transitions, how much of it dictionary words cover, the path of the text and the
neighbouring words.  Everything runs in DataFrame functions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parlance.llm.storage import written

# '=' only pads the end of a value: before another one, quoted or not, it assigns.
CANDIDATE = r"""[A-Za-z0-9+/_\-]{16,}+(?:={1,2}(?!["']?[A-Za-z0-9+/_=\-]))?+"""
CONTEXT_CHARS = 40
REDACTED = "[secret]"

# Words that announce a secret, words that announce other long values, and signs of sample data.
SECRET_WORDS = ["token", "secret", "password", "passwd", "pwd", "api_key", "api-key", "apikey", "access_key",
                "private_key", "auth", "bearer", "credential"]
OTHER_WORDS = ["sha1", "sha256", "md5", "checksum", "digest", "hash", "commit", "revision", "uuid", "order",
               "invoice", "card", "phone", "isbn", "version", "build", "image", "base64", "file", "path", "url"]
SAMPLE_WORDS = ["example", "sample", "dummy", "placeholder", "your", "changeme", "xxxx", "fake"]
# Common parts of identifiers, paths and prose: what a random string does not consist of.
DICTIONARY = SECRET_WORDS + OTHER_WORDS + SAMPLE_WORDS + [
    "user", "name", "value", "config", "service", "manager", "factory", "handler", "request", "response", "client",
    "server", "data", "base", "list", "item", "index", "number", "string", "message", "content", "document", "page",
    "home", "local", "share", "lib", "main", "model", "view", "control", "create", "update", "delete", "get", "set",
    "here", "from", "with", "the", "and", "for", "that", "this", "tion", "ing", "ment", "able", "test", "www", "com"]

# Long plain words are made of these in the examples.
SYLLABLES = ["inter", "contra", "ver", "ge", "be", "un", "re", "trans", "for", "al", "na", "mi", "to", "lu", "so", "per",
             "schaft", "lich", "keit", "ung", "ness", "less", "ship", "ist", "ized", "ation", "mente", "eaux", "elle",
             "ting", "tra", "ple", "donau", "dampf", "haus", "graph", "logy", "cal", "ly", "ity", "ous", "the", "er", "en"]


def _any_of(words: list[str]) -> str:
    return "|".join(sorted(words, key=len, reverse=True))


def _names(words: list[str]) -> str:
    """What a name that holds one of ``words`` looks like right before its value."""
    return rf"""(?:{_any_of(words)})[\w.\-]*["']?(?:\s*[:=]+>?\s*|\s+(?:is\s+)?)["']?$"""


def _changes(text: Column, one: str, other: str) -> Column:
    """How often a character of one kind stands next to one of the other kind."""
    border = f"(?<=[{one}])(?=[{other}])|(?<=[{other}])(?=[{one}])"
    return F.length(F.regexp_replace(text, border, "~")) - F.length(text)


def _features() -> dict[str, Column]:
    value, before, after = F.col("value"), F.lower("before"), F.lower("after")
    length, low = F.length("value"), F.lower("value")
    path = F.lower(F.coalesce("path", F.lit("")))
    return {
        "length": length,
        "digit_changes": _changes(value, "0-9", "A-Za-z") / length,
        "case_changes": _changes(value, "a-z", "A-Z") / length,
        "vowel_changes": _changes(low, "aeiou", "b-df-hj-np-tv-z") / length,
        "consonants": 1 - F.length(F.regexp_replace(low, "[b-df-hj-np-tv-z]{4,}", "")) / length,
        "digit_share": F.length(F.regexp_replace(value, "[^0-9]", "")) / length,
        "distinct_share": F.size(F.array_distinct(F.split(value, ""))) / F.least(length, F.lit(16)),
        "coverage": 1 - F.length(F.regexp_replace(low, _any_of(DICTIONARY), "")) / length,
        "sample_value": low.rlike(_any_of(SAMPLE_WORDS)),
        "secret_before": before.rlike(_any_of(SECRET_WORDS)),
        "other_before": before.rlike(_any_of(OTHER_WORDS)),
        "secret_named": before.rlike(_names(SECRET_WORDS)),
        "other_named": before.rlike(_names(OTHER_WORDS)),
        "assigned": before.rlike("""[=:]\\s*["']?$"""),
        "quoted": before.rlike("""["']$""") & after.rlike("""^["']"""),
        "sample_near": F.concat(before, F.lit(" "), after).rlike(_any_of(SAMPLE_WORDS)),
        "test_path": path.rlike("test|example|sample|fixture|mock|docs?/"),
        "config_path": path.rlike(r"\.(env|ya?ml|json|toml|ini|properties|conf)$"),
    }


def secret_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      path_col: str = "source") -> DataFrame:
    """Each run of 16 or more key characters that has a letter or digit, in its context.

    ``doc_id``, ``path``, ``start`` (characters before it), ``value``, and the 40
    characters of text ``before`` and ``after`` it, other candidates included.  A text without one, or null, gives no row.  Other columns are ignored.
    """
    found = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(path_col).cast("string").alias("path"),
                         F.col(text_col).alias("text"))
             .select("doc_id", "path", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("values"), "text")
             .where(F.size("values") > 0)
             .withColumn("gaps", F.split("text", CANDIDATE)))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(
        F.zip_with("values", F.slice("gaps", 1, F.size("values")), lambda v, gap: F.struct(
            F.length(gap).alias("gap"), F.length(v).alias("value"))), begin,
        lambda done, x: F.struct((done["at"] + x["gap"] + x["value"]).alias("at"),
                                 F.concat(done["starts"], F.array(done["at"] + x["gap"])).alias("starts")),
        lambda done: done["starts"])
    # Gaps and values in turn; as values are long, three of them and the gaps between always fill the context.
    pieces = F.flatten(F.zip_with("gaps", "values", lambda gap, v: F.array(gap, v)))
    near = 7

    def context(side: Callable[[Column, Column], Column], first: Column, count: Column) -> Column:
        return side(F.array_join(F.slice("pieces", first, count), ""), F.lit(CONTEXT_CHARS))

    before = F.transform("values", lambda v, i: context(F.right, F.greatest(2 * i + 2 - near, F.lit(1)), F.least(2 * i + 1, F.lit(near))))
    after = F.transform("values", lambda v, i: context(F.left, 2 * i + 3, F.lit(near)))
    return (found.withColumn("pieces", pieces).select("doc_id", "path", F.inline(F.arrays_zip(
        starts.alias("start"), F.col("values").alias("value"), before.alias("before"), after.alias("after"))))
            .where(F.col("value").rlike("[A-Za-z0-9]")))


def train_secret_filter(findings: DataFrame, trees: int = 40, depth: int = 7, seed: int = 3) -> PipelineModel:
    """Train the forest on labelled findings: ``value``, ``before``, ``after``, ``path``, ``is_secret``."""
    names = list(_features())
    # Written, because training goes over the rows several times.
    rows = written(findings.select(F.col("is_secret").cast("int").alias("label"),
                                   *(f.cast("double").alias(n) for n, f in _features().items())), "finding_features")
    return Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)]).fit(rows)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source",
                 model: PipelineModel | None = None) -> DataFrame:
    """The candidates with ``probability`` and ``is_secret``.

    Without a ``model`` trained on reviewed findings, one is trained on
    :func:`example_findings`.
    """
    model = model or train_secret_filter(written(example_findings(docs.sparkSession), "findings"))
    candidates = secret_candidates(docs, id_col, text_col, path_col)
    judged = model.transform(candidates.withColumns({n: f.cast("double") for n, f in _features().items()}))
    return (judged.withColumn("probability", vector_to_array("probability")[1])
            .select("doc_id", "path", "start", "value", "before", "after", "probability",
                    (F.col("prediction") == 1).alias("is_secret")))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source",
                   model: PipelineModel | None = None) -> DataFrame:
    """``docs`` with each secret in its text replaced by ``[secret]``; no row is dropped."""
    found = find_secrets(docs, id_col, text_col, path_col, model).where("is_secret")
    values = written(found.groupBy("doc_id").agg(F.collect_set("value").alias("values")), "secrets")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"))
    longest_first = F.array_sort("values", lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(longest_first, F.col("row")[text_col], lambda text, v: F.replace(text, v, F.lit(REDACTED)))
    return (rows.join(values, rows.doc_id.eqNullSafe(values.doc_id), "left")
            .select(F.col("row").withField(text_col, F.when(F.col("values").isNull(), F.col("row")[text_col]).otherwise(clean)).alias("row"))
            .select("row.*"))


def example_findings(spark: SparkSession, rows: int = 6000, seed: int = 5) -> DataFrame:
    """Labelled findings to start with, until reviewed ones exist.

    Every value is made up: random keys announced as such, and what scanners mistake
    for keys (checksums, numbers, identifiers, paths, placeholders and encoded images).
    """
    def roll(salt: str) -> Column:
        return F.xxhash64("id", F.lit(salt), F.lit(seed))

    def pick(salt: str, options: list) -> Column:
        return F.get(F.array(*(o if isinstance(o, Column) else F.lit(o) for o in options)),
                     F.pmod(roll(salt), F.lit(len(options))).cast("int"))

    # Parts that several kinds of findings share are columns, which keeps the generated code small.
    random_digits = F.concat(*(F.sha2(F.concat_ws("-", "id", F.lit(f"{seed}{i}")), 256) for i in range(3)))
    digits = F.col("digits")
    size = pick("size", [20, 24, 32, 32, 40, 40, 40, 64])
    hexadecimal = F.substr(digits, F.lit(1), size)
    mixed = F.substr(F.regexp_replace(F.base64(F.unhex(digits)), "[/+=]", "k"), F.lit(1), size)
    key = pick("key", [hexadecimal, hexadecimal, F.upper(hexadecimal), mixed, mixed])
    few = pick("few", [16, 16, 20, 20, 24, 32, 40])
    letters = F.substr(F.regexp_replace(F.base64(F.unhex(digits)), "[0-9/+=]", ""), F.lit(1), few)
    capitals = F.substr(F.regexp_replace(F.upper(F.base64(F.unhex(digits))), "[0189/+=]", ""), F.lit(1), few)
    few_digits = pick("letters", [letters, letters, F.upper(letters), capitals])
    earlier = F.concat(pick("earlier", SECRET_WORDS + OTHER_WORDS), F.lit("="), F.substr(digits, F.lit(70), F.lit(16)), F.lit("\n"))
    prose = pick("prose", ["of the ", "and so ", "was in. ", "\n", "for them, ", "", earlier, earlier])
    sign = pick("sign", [" = \"", "=\"", ": \"", "=", ": ", " = '", ":", " "])
    owner = pick("owner", ["", "", "", "aws_", "database_", "my-", "profile_", "image_service_", "github."])
    use = pick("use", ["", "", "", "_key", "_value", "-prod", "_v2"])
    secret_name = F.concat(owner, pick("word", SECRET_WORDS), use)
    case = pick("case", [0, 0, 0, 1])
    parts = [w for w in DICTIONARY if w.isalpha()]
    name = F.concat(*(F.initcap(pick(f"part{i}", parts)) for i in range(4)))
    low_word = F.concat(*(pick(f"syllable{i}", SYLLABLES) for i in range(4)), pick("more", ["", *SYLLABLES]), pick("most", ["", *SYLLABLES]))
    word = pick("capital", [low_word, low_word, F.initcap(low_word), F.upper(low_word)])
    several = F.regexp_replace(name, "(?<=[a-z])(?=[A-Z])", "_")
    plain_name = pick("style", [name, F.lower(several), F.upper(several), F.lower(F.replace(several, F.lit("_"), F.lit("-"))),
                                F.lower(F.replace(several, F.lit("_"), F.lit("/")))])
    number = F.substr(F.regexp_replace(digits, "[a-f]", ""), F.lit(1), pick("digits", [16, 16, 16, 18, 20]))
    shared = {"key": key, "few_digits": few_digits, "secret_name": secret_name, "word": word, "name": name,
              "plain_name": plain_name, "number": number, "mixed": mixed}
    key, few_digits, secret_name, word, name, plain_name, number, mixed = map(F.col, shared)
    kinds = [  # is it a secret, what announces it, its value
        (True, secret_name, key),
        (True, secret_name, key),
        (True, secret_name, key),
        (True, secret_name, few_digits),
        (False, pick("word", OTHER_WORDS), key),
        (False, pick("word", OTHER_WORDS), few_digits),
        (False, F.lit(""), word),
        (False, secret_name, word),
        (False, F.lit(""), plain_name),
        (False, secret_name, plain_name),
        (False, F.lit(""), number),
        (False, pick("word", SECRET_WORDS + OTHER_WORDS), number),
        (False, pick("word", SECRET_WORDS + ["x"]), F.concat(name, F.substring(number, 1, 1))),
        (False, pick("word", OTHER_WORDS), F.concat(F.lower(F.regexp_replace(name, "(?<=[a-z])(?=[A-Z])", "/")), F.substring(number, 1, 2))),
        (False, pick("word", SECRET_WORDS), F.concat(pick("sample", SAMPLE_WORDS), F.lit("_"), pick("word", SECRET_WORDS), F.lit("_here_"), F.substring(number, 1, 4))),
        (False, F.lit("image/png;base64"), F.concat(mixed, mixed, mixed)),
        (False, F.lit(""), hexadecimal),
    ]
    finding = F.get(F.array(*(F.struct(F.lit(s).alias("is_secret"), w.alias("word"), v.alias("value")) for s, w, v in kinds)),
                    F.pmod("id", F.lit(len(kinds))).cast("int"))
    announced = F.concat(prose, F.when(F.col("finding.word") == "", "").otherwise(F.concat("finding.word", sign)))
    before = F.when(case == 1, F.upper(announced)).otherwise(announced)
    quote = F.when(F.endswith("before", F.lit('"')), '"').when(F.endswith("before", F.lit("'")), "'").otherwise("")
    row = F.struct(
        F.col("finding.value").alias("value"), "before",
        F.concat(quote, pick("after", [" in the", "\n", ", and", ";", ""])).alias("after"),
        pick("path", ["src/main.py", "config/app.yml", ".env", "notes.txt", "web", None]).alias("path"),
        F.col("finding.is_secret").alias("is_secret"))
    # Unpacked from an array, values are made before their length is tested. Else the test would
    # repeat all expressions above, as code too long to compile.
    return (spark.range(0, rows, 1, 4).withColumn("digits", random_digits).withColumns(shared)
            .withColumn("finding", finding).withColumn("before", before)
            .select(F.inline(F.array(row))).where(F.length("value") >= 16))
