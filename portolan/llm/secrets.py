"""Secrets in texts: broad candidates, cleaned by a random forest.

Any long run of key-like characters is a candidate. A forest trained on
labelled findings removes the false ones. It looks at length, changes between
character classes, how much of a candidate is made of common letter triples,
the document's path and the neighbouring words. Everything runs as DataFrame
functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.models import detached
from portolan.sources.files import written

MIN_LENGTH = 16
#: Letter triples in the dictionary, the most frequent ones among neighbouring words.
DICTIONARY_SIZE = 3000

_VALUE = f"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}"
#: A value with what lies between it and the one before; ``\G`` keeps the search linear after the last value.
_NEXT_VALUE = rf"(?s)\G(.*?)({_VALUE})"
_KEYWORDS = "(?i)key|token|secret|passw|pwd|auth|credential"
_NUMBERS = ["length", "changes", "digits", "capitals", "coverage", "keyword"]
_WORDS = ["path", "before", "after"]


def _triples(c) -> F.Column:
    low = F.lower(c)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(low) - 2, F.lit(1))), lambda i: F.substring(low, i, F.lit(3)))


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """``(doc_id, position, run, value, path, before, after)`` for every long run of key-like characters.

    ``position`` is the number of the word and ``run`` that of the value in
    its word, both from 0. ``before`` is what precedes the value in its word
    and the two words before it, ``after`` the next word. Between two values
    of one word, both stop at the other value, which ``before`` includes, so
    a long word without blanks is not copied for each of its values. NULL and
    empty texts have no candidates; a NULL path is empty.
    """
    words = docs.select("doc_id", F.coalesce(F.col(path).cast("string"), F.lit("")).alias("path"), F.split("text", r"\s+").alias("words"))
    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: (F.length(F.get("words", i)) >= MIN_LENGTH)
                  & F.get("words", i).rlike(_VALUE))
    near = lambda i: F.coalesce(F.get("words", i), F.lit(""))
    parts = lambda i, group: F.regexp_extract_all(near(i), F.lit(_NEXT_VALUE), F.lit(group))
    found = F.transform(at, lambda i: F.struct(
        i.alias("position"), parts(i, 1).alias("gaps"), parts(i, 2).alias("values"),
        F.concat_ws(" ", near(i - 2), near(i - 1)).alias("left"), near(i + 1).alias("right")))
    runs = F.transform("values", lambda value, k: F.struct(
        k.alias("run"), value.alias("value"),
        F.when(k == 0, F.concat_ws(" ", "left", F.get("gaps", k))).otherwise(
            F.concat(F.get("values", k - 1), F.get("gaps", k))).alias("before"),
        F.coalesce(F.get("gaps", k + 1), "right").alias("after")))
    return (words.where(F.size("words") > 0).select("doc_id", "path", F.inline(found))
            .select("doc_id", "position", "path", F.inline(runs))
            .select("doc_id", "position", "run", "value", "path", "before", "after"))


def dictionary(found: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """The most frequent letter triples of the words next to candidates; at most ``size``."""
    triples = found.select(F.explode(_triples(F.col("after"))).alias("t")).where(F.col("t").rlike("^[a-z]{3}$"))
    top = triples.groupBy("t").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "t").limit(size)
    return [row["t"] for row in top.collect()]


def describe(found: DataFrame, known: list[str]) -> DataFrame:
    """Add the features of each candidate and the vector the forest reads."""
    value, size = F.col("value"), F.length("value")
    left = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]", "")) / size
    parts = _triples(value)
    common = F.filter(parts, lambda t: F.array_contains(F.lit(known or [""]), t))
    described = found.withColumns({
        "length": size.cast("double"), "digits": left("0-9"), "capitals": left("A-Z"),
        "changes": F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+", ".")) / size,
        "coverage": F.size(common) / F.size(parts), "keyword": F.col("before").rlike(_KEYWORDS).cast("double")})
    return FeatureHasher(inputCols=[*_NUMBERS, *_WORDS], outputCol="features", numFeatures=128).transform(described)


def train_filter(described: DataFrame, labels: DataFrame) -> RandomForestClassificationModel:
    """Fit the forest on ``labels`` (``doc_id``, ``position``, ``run``, ``secret`` 0 or 1) of described candidates."""
    known = described.join(labels.where("secret in (0, 1)"), ["doc_id", "position", "run"])
    # Most features are hashed words. A third of all at every split lets enough trees see the few that count, such as a keyword.
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=30, maxDepth=6, seed=11, featureSubsetStrategy="onethird")
    return detached(described.sparkSession, forest.fit(known.select("features", F.col("secret").cast("double"))))


def find_secrets(docs: DataFrame, labels: DataFrame, path: str = "source", threshold: float = 0.5) -> DataFrame:
    """Every candidate with the forest's probability that it is a secret.

    ``labels`` names findings of ``docs`` by ``doc_id``, ``position`` and
    ``run`` (the first in its word if there is no such column) and says
    whether each is a ``secret``; without any, nothing can be ruled out and
    every candidate counts as a secret. Returns ``(doc_id, position, run,
    value, probability, secret)``. A label counts for every document that has
    its id; documents without an id are scanned, but cannot be labelled.
    """
    found = written(candidates(docs, path), "candidates")
    described = describe(found, dictionary(found))
    run = F.col("run") if "run" in labels.columns else F.lit(0).alias("run")
    known = written(labels.select("doc_id", "position", run, "secret"), "labels")
    if known.where("secret in (0, 1)").isEmpty():
        return found.select("doc_id", "position", "run", "value", F.lit(1.0).alias("probability"), F.lit(True).alias("secret"))
    chance = F.try_element_at(vector_to_array("probability"), F.lit(2))
    return train_filter(described, known).transform(described).select(
        "doc_id", "position", "run", "value", F.coalesce(chance, F.lit(0.0)).alias("probability")).withColumn(
        "secret", F.col("probability") >= threshold)
