"""Find credentials in documents, with a random forest to drop false findings.

Long unbroken runs of key characters are candidates, and so is whatever is
assigned to a name like ``password``. Most are harmless: long words, card or
order numbers, file paths. The forest tells them from secrets by length,
character transitions, dictionary coverage, path and neighbouring words, and
decides on every one of them. It learns from labelled findings. Where no
reviewed ones exist, ``label_clear_findings`` labels by rule those that leave
no doubt. The forest does not see what that rule looks for, the name that a
value is assigned to, so it has to tell secrets by everything else.

Everything here is DataFrame and SQL work inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrigrid.llm import shared

#: Characters before and after a candidate that count as its surroundings.
CONTEXT = 40
#: Words just before a value that announce a credential, and below words that speak against one.
CREDENTIAL_WORDS = "token|secret|password|passwd|pwd|api[_ -]?key|access[_ -]?key|auth|credential|private[_ -]?key|bearer"
#: A credential word may have one more word in its name, as in SECRET_KEY.
CREDENTIAL_NAME = rf"(?:{CREDENTIAL_WORDS})(?:[_-][A-Za-z0-9]{{1,16}})?"
HARMLESS_WORDS = "example|sample|dummy|placeholder|checksum|digest|commit|sha1|sha256|md5|uuid|order|invoice"
#: What stands between a name and its value. The first test is quick and fails at most places of a text.
_ASSIGNED = (
    r"(?<=[\s=:>\"'])(?<=[=:>]\s{0,4}[\"']?|[rR]\s)"
    rf"(?<=(?i:{CREDENTIAL_NAME})[\"'\]]{{0,2}}\s{{0,4}}[=:][=>]?\s{{0,4}}[\"']?|[:=]\s{{0,4}}[\"']?(?i:bearer)\s)"
)
#: A quoted value goes to the closing quote; another one to a space, a quote, the next URL parameter or closing punctuation.
_VALUE = (
    r"(?:(?<=\")[^\"\r\n]{4,}+(?=\")|(?<=')[^'\r\n]{4,}+(?=')"
    r"|(?:[^\s\"'&,;)]|&(?!\w{1,40}=)|[,;)](?![\s\"']|$)){4,}+)"
)
#: A long run of key characters, or several joined by dots, as in a signed token.
#: It ends at '=', so that a name is no part of its value, unless that is padding.
_KEY = "[A-Za-z0-9_+/-]"
_RUN = rf"{_KEY}{{16,}}+(?:\.(?:{_KEY}++\.)?{_KEY}{{16,}}+)*+" r"(?:={1,2}+(?![\"']?[A-Za-z0-9_+/-]))?+"
#: Addresses are no values: what they hold is looked at by itself.
CANDIDATE = rf"{_ASSIGNED}(?!https?://){_VALUE}|{_RUN}"
#: The forest is fitted on at most about this many labelled findings.
TRAINING_ROWS = 50_000
DICTIONARY_WORDS = 300
REDACTED = "[REDACTED]"

#: What the forest sees, and what only the rule for labels does.
FEATURES = (
    "length", "digits", "capitals", "vowels", "signs", "transitions", "distinct", "dictionary",
    "in_path", "slashes", "quoted", "neighbours", "prose", "harmless_word",
)
NAMING = ("assigned", "credential_word")
#: One of this many labelled findings is kept from the forest to measure it.
HELD_OUT = 5


def find_candidates(docs: DataFrame, *keys: str) -> DataFrame:
    """One row per candidate: the ``keys`` columns, start (in characters), value, before and after.

    The text is cut at the candidates, so that positions and surroundings
    follow from the pieces. Null and empty texts have no candidate.
    """
    pieces, values = F.col("pieces"), F.col("found")
    held = docs.select(*keys, "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found")).where(F.size("found") > 0)
    cut = held.select(*keys, "found", F.split("text", CANDIDATE, -1).alias("pieces"))
    lengths = F.transform(F.arrays_zip(pieces, values), lambda x: F.length(x["pieces"]) + F.coalesce(F.length(x["found"]), F.lit(0)))
    starts = F.aggregate(
        lengths,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")),
        lambda done, size: F.struct((done["at"] + size).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all")),
    )["all"]
    placed = cut.select(*keys, "pieces", "found", starts.alias("starts"), F.posexplode("found").alias("n", "value"))
    piece = lambda at: F.get("pieces", at)
    return placed.select(
        *keys,
        (F.get("starts", F.col("n")) + F.length(piece(F.col("n")))).alias("start"),
        "value",
        # The name of a value can be a candidate itself.
        F.right(F.concat(F.coalesce(F.get("found", F.col("n") - 1), F.lit("")), piece(F.col("n"))), F.lit(CONTEXT)).alias("before"),
        F.left(piece(F.col("n") + 1), F.lit(CONTEXT)).alias("after"),
    )


def frequent_words(docs: DataFrame, count: int = DICTIONARY_WORDS) -> list[str]:
    """The most frequent words of four to ten letters in all documents, by a heavy-hitter sketch."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\b\p{L}{4,10}+\b"), F.lit(0))).alias("word"))
    top = words.agg(F.expr(f"approx_top_k(word, {count}, {20 * count})").alias("top")).first().top
    return sorted(row["item"] for row in top or [] if row["item"])


def _share(pattern: str) -> Column:
    return F.regexp_count("value", F.lit(pattern)) / F.length("value")


def with_features(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """``findings`` (value, before, after and any other columns but FEATURES and NAMING) with what forest and rule look at."""
    before, value = F.lower("before"), F.col("value")
    around = F.concat(before, F.lit(" "), F.lower("after"))
    covered = known = F.lit(0.0)
    if dictionary:
        # Longer words first, so that they are not covered in part.
        words = "|".join(sorted(dictionary, key=lambda word: (-len(word), word)))
        covered = 1 - F.length(F.regexp_replace(F.lower("value"), F.lit(words), F.lit(""))) / F.length("value")
        known = F.regexp_count(around, F.lit(rf"\b(?:{words})\b"))
    features = {
        "length": F.length("value"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "vowels": _share("[aeiouAEIOU]"),
        "signs": _share("[^A-Za-z0-9]"),
        "transitions": _share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])"),
        "distinct": F.size(F.array_distinct(F.split(value, ""))),
        "dictionary": covered,
        "in_path": before.rlike(r"([/\\.]|://\S*)$") | F.col("after").rlike(r"^[.@\\][A-Za-z]"),
        "slashes": F.regexp_count("value", F.lit("/")),
        "assigned": before.rlike("([=:][=>]?\\s*[\"']?|\\bbearer\\s+)$"),
        "quoted": before.rlike("[\"']$") & F.col("after").rlike("^[\"']"),
        "credential_word": before.rlike(rf"{CREDENTIAL_NAME}\W{{0,12}}(is\W{{1,3}})?$"),
        "neighbours": known,
        "prose": F.regexp_count(around, F.lit(r"[\p{L} ]")) / F.length(around),
        "harmless_word": before.rlike(rf"({HARMLESS_WORDS})\W{{0,5}}$"),
    }
    return findings.withColumns({name: features[name].cast("double") for name in (*FEATURES, *NAMING)})


def _named() -> Column:
    return (F.col("credential_word") == 1) & (F.col("assigned") == 1)


def label_clear_findings(featured: DataFrame) -> DataFrame:
    """Adds ``label``: 1 for a mixed value assigned to a credential word, 0 for plain words, numbers and paths, else null.

    An unquoted value of letters alone is a word or a variable, whatever its name.
    """
    varied = (F.col("digits") > 0.1) | ((F.col("digits") > 0) & (F.col("transitions") > 0.1))
    mixed = varied & (F.col("digits") < 0.95) & (F.col("distinct") >= 8)
    path = (F.col("in_path") == 1) & (F.col("credential_word") == 0)
    plain = (F.col("digits") == 0) | (F.col("digits") == 1) | path | (F.col("harmless_word") == 1)
    word = (F.col("quoted") == 0) & F.col("value").rlike(r"^[\p{L}_.()\[\]{}$<>-]+$")
    return featured.withColumn("label", F.when(mixed & _named(), 1.0).when((plain & ~_named()) | word, 0.0))


def fit_filter(labelled: DataFrame, trees: int = 20, depth: int = 6, seed: int = 7) -> RandomForestClassificationModel | None:
    """The forest, fitted on rows with FEATURES and a label of 0 or 1; None if only one label occurs.

    Repeated findings count once. Beyond ``TRAINING_ROWS`` rows a seeded sample is used.
    """
    rows = shared.checkpointed(labelled.where("label is not null").select("label", *FEATURES).distinct())
    size = {row.label: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(size) < 2:
        return None
    part = {label: min(1.0, TRAINING_ROWS / 2 / count) for label, count in size.items()}
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featuresCol="features").fit(
        _assembled(rows.sampleBy("label", part, seed))
    )


def _assembled(featured: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(featured)


def _held_out() -> Column:
    """By the value, so that copies of a finding are all on one side."""
    return F.pmod(F.xxhash64("value"), F.lit(HELD_OUT)) == 0


def scored_findings(docs: DataFrame, *keys: str) -> DataFrame:
    """Candidates of ``docs`` with all features, ``label`` (null if in doubt), ``held_out`` and the forest's ``score``.

    The forest learns from labelled findings that are not held out. If these
    lack one of the two labels, it learns from all; if all do, there is no
    forest, and every value assigned to a credential word is a secret unless
    it is labelled harmless.
    """
    featured = shared.checkpointed(
        label_clear_findings(with_features(find_candidates(docs, *keys), frequent_words(docs))).withColumn("held_out", _held_out())
    )
    model = fit_filter(featured.where("not held_out")) or fit_filter(featured)
    if model is None:
        return featured.withColumn("score", F.coalesce("label", _named().cast("double")))
    return model.transform(_assembled(featured)).withColumn("score", vector_to_array("probability")[1])


def measure_filter(docs: DataFrame) -> DataFrame:
    """How the forest does on labelled findings that it has not seen: label, findings and those it agrees on."""
    seen = scored_findings(docs).where("held_out and label is not null")
    return seen.groupBy("label").agg(F.count("*").alias("findings"), F.count_if((F.col("score") >= 0.5) == (F.col("label") == 1)).alias("right"))


def judge(docs: DataFrame, *keys: str) -> DataFrame:
    """Candidates of ``docs`` with ``score`` (the forest's probability of a secret) and ``is_secret``."""
    scored = scored_findings(docs, *keys)
    return scored.select(*keys, "start", "value", "score", (F.col("score") >= 0.5).alias("is_secret"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per candidate: doc_id, start, length, value_sha256, score and is_secret.

    The value itself is left out, so that the report spreads no secrets.
    Repeated rows report their candidates one by one.
    """
    return judge(docs, "doc_id").select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret"
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All documents with all their columns; secrets in their texts are replaced by ``[REDACTED]``.

    Findings depend on the text alone, so they meet their documents by its
    digest. Only documents with a candidate take part in that join. A secret is
    replaced where it was found, and wherever else it stands unless it could be
    an ordinary word or number there.
    """
    digest = F.sha2("text", 256)
    found = judge(docs.select("text", digest.alias("digest")), "digest").where("is_secret")
    secrets = found.groupBy("digest").agg(F.collect_set("value").alias("secrets"))
    whole = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False)).alias("held"))
    in_place = F.array_join(
        F.zip_with(
            F.split("row.text", CANDIDATE, -1),
            F.regexp_extract_all("row.text", F.lit(CANDIDATE), F.lit(0)),
            lambda piece, value: F.concat(
                piece, F.when(value.isNull(), "").when(F.array_contains("secrets", value), REDACTED).otherwise(value)
            ),
        ),
        "",
    )
    # Longer secrets first: one may be a part of another.
    distinctive = F.filter("secrets", lambda secret: (F.length(secret) >= 8) & secret.rlike("[0-9]") & secret.rlike("[^0-9]"))
    ordered = F.array_sort(distinctive, lambda a, b: F.length(b) - F.length(a))
    text = F.aggregate(ordered, in_place, lambda done, secret: F.replace(done, secret, F.lit(REDACTED)))
    touched = (
        whole.where("held")
        .withColumn("digest", F.sha2("row.text", 256))
        .join(secrets, "digest", "left")
        .withColumn("row", F.when(F.col("secrets").isNull(), F.col("row")).otherwise(F.col("row").withField("text", text)))
    )
    return whole.where("not held").select("row.*").unionAll(touched.select("row.*"))


def run_scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secret findings in all documents."""
    return scan_secrets(shared.table(spark, tables_dir, "documents"))
