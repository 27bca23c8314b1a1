"""Secrets in texts: candidate strings, judged by a random forest to remove false positives.

Candidates are runs of at least 16 letters, digits and ``_ + / -`` with a digit among
them, and the whole body of a private-key block. The forest looks at a candidate's length, its
mix of characters, how often the kind of character changes, how much of it dictionary words
cover, whether it is part of a path, and the words and signs beside it. A rule on the place
alone takes ``password = "change-this-password-1"`` for a secret; the forest learns from
look-alikes that stand in the same places to tell it from a key. It is trained with Spark's own forest and then written out as a
column expression, so scanning and masking are plain column work on each document's row:
no document is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BODY = r"(?<=-)(?<=PRIVATE KEY(?: BLOCK)?-----)[^-]{16,}+(?:-[^-]++){0,9}+(?=-----END )"
CANDIDATE = KEY_BODY + r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])[A-Za-z0-9_+/-]{16,}={0,2}"
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|api|key|auth|bearer|credential|private)"
KNOWN_KEYS = (r"^((AKIA|ASIA)[0-9A-Z]{16}$|gh[opsur]_[A-Za-z0-9]{30}|github_pat_|glpat-|xox[abeprs]-|[rs]k_(live|test)_"
              r"|sk-(proj-|ant-)?[A-Za-z0-9]{20}|AIza[0-9A-Za-z_-]{35}$)")
FEATURES = ["length", "digits", "capitals", "distinct", "transitions", "dictionary", "path", "assigned", "quoted", "credential",
            "mixed", "called", "header", "known", "block"]
HEADER = r"""(?i)(\bbearer|authorization["']?\s*[=:]\s*["']?\w+)\s+$"""
BLOCK = r"PRIVATE KEY( BLOCK)?-----\s*$"
CALLED = r"^(\(|\[|\.\w)"
MIXED = "[0-9][A-Za-z]|[A-Za-z][0-9]"
MASK = "[SECRET]"
BESIDE = 40


def _findings(text: Column) -> Column:
    """Array of (before, value, after) for every candidate, with up to BESIDE characters on each side."""
    values = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    between = F.split(text, CANDIDATE, -1)
    return F.when(text.rlike(CANDIDATE), F.transform(
        F.arrays_zip(values.alias("value"), F.slice(between, 1, F.size(values)).alias("before"),
                     F.slice(between, 2, F.size(values)).alias("after")),
        lambda x: F.struct(F.right(x["before"], F.lit(BESIDE)).alias("before"), x["value"].alias("value"),
                           F.left(x["after"], F.lit(BESIDE)).alias("after"))))


def _stands_as_credential(before: Column, value: Column, after: Column) -> Column:
    """Whether a candidate has the place or the form of a credential.

    That is: a value assigned to a credential's name, in quotes or not; one after
    ``Bearer`` or an authorization scheme; a known key prefix; a web token's part; the
    body of a private key. Without quotes a letter must stand beside a digit, which
    tells keys from names such as ``order_items_2024``, and no call or member may follow.
    """
    quoted = before.rlike(CREDENTIAL_WORDS + r"""\w*["']?\s*[=:]\s*["']$""")
    bare = before.rlike(CREDENTIAL_WORDS + r"""\w*["']?\s*[=:]\s*$""") & ~after.rlike(CALLED)
    header, mixed = before.rlike(HEADER), value.rlike(MIXED)
    token = value.startswith("eyJ") & after.startswith(".")
    return ((quoted & value.rlike("[A-Za-z]")) | ((bare | header) & mixed) | value.rlike(KNOWN_KEYS) | token
            | before.rlike(BLOCK))


def _features(before: Column, value: Column, after: Column, dictionary: list[str]) -> list[Column]:
    size = F.length(value).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    known = "(?i)(" + "|".join(dictionary) + ")" if dictionary else "$^"
    flag = lambda condition: condition.cast("double")
    return [
        size, share("[0-9]"), share("[A-Z]"), F.size(F.array_distinct(F.split(value, ""))) / size,
        share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"),
        1 - F.length(F.regexp_replace(value, known, "")) / size,
        flag(value.contains("/") | before.rlike(r"[/\\.@]$") | after.rlike(r"^[/\\.@]\w")),
        flag(before.rlike(r"""[=:]\s*["']?$""")), flag(before.rlike("""["']$""") & after.rlike("""^["']""")),
        flag(before.rlike(CREDENTIAL_WORDS + r"""\w*["']?\s*[=:]\s*["']?$""")), flag(value.rlike(MIXED)), flag(after.rlike(CALLED)),
        flag(before.rlike(HEADER)), flag(value.rlike(KNOWN_KEYS) | (value.startswith("eyJ") & after.startswith("."))),
        flag(before.rlike(BLOCK)),
    ]


def common_words(docs: DataFrame, text_column: str = "text", most: int = 200) -> list[str]:
    """The most frequent words of 4 to 12 letters a-z in all texts, for the dictionary feature."""
    words = docs.select(F.explode(F.regexp_extract_all(F.lower(text_column), F.lit("[a-z]{4,12}"), F.lit(0))).alias("word"))
    return [r["word"] for r in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(most).collect()]


def candidate_findings(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """(before, value, after) of every candidate in ``docs``: what people or rules label."""
    return docs.select(F.explode(_findings(F.col(text_column))).alias("x")).select("x.*")


def label_by_format(findings: DataFrame) -> DataFrame:
    """Label findings where nobody has reviewed any: 1 for what has the place or the form of a credential.

    Everything else, such as card or order numbers and long compound words, is labelled 0.
    """
    return findings.withColumn("secret", _stands_as_credential(F.col("before"), F.col("value"), F.col("after")).cast("int"))


class SecretForest:
    """A trained forest as nested (feature, threshold, low, high) tuples with 0 or 1 at the leaves."""

    def __init__(self, trees: list, dictionary: list[str]):
        self.trees, self.dictionary = trees, dictionary

    @classmethod
    def train(cls, findings: DataFrame, dictionary: list[str], most_findings: int = 5000, trees: int = 15,
              depth: int = 5) -> SecretForest:
        """Fit on at most ``most_findings`` rows (before, value, after, secret), half of them secrets where there are enough.

        Rows with a null among them teach nothing. Without both labels, every candidate
        gets the only label seen, and 0 if there is none.
        """
        columns = ["before", "value", "after", "secret"]
        clean = findings.select(*columns).dropna()
        hashed = F.xxhash64("value", "before")
        halves = [clean.where(F.col("secret") == label).orderBy(hashed, "value").limit(most_findings // 2) for label in (0, 1)]
        rows = halves[0].unionByName(halves[1]).select(F.col("secret").cast("double").alias("secret"), *[
            x.alias(name) for x, name in zip(_features(F.col("before"), F.col("value"), F.col("after"), dictionary), FEATURES)])
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows).select("secret", "features").cache()
        try:
            seen = [r["secret"] for r in rows.select("secret").distinct().collect()]
            if len(seen) < 2:
                return cls([seen[0] if seen else 0.0], dictionary)
            # each split sees half of the features: one that parts the examples well must not decide alone
            model = RandomForestClassifier(labelCol="secret", numTrees=trees, maxDepth=depth, seed=11,
                                           featureSubsetStrategy="0.5").fit(rows)
        finally:
            rows.unpersist()
        return cls([_parse(tree.toDebugString) for tree in model.trees], dictionary)

    def probability(self, before: Column, value: Column, after: Column) -> Column:
        """Share of the trees that take the candidate for a secret."""
        packed = F.array(F.array(*_features(before, value, after, self.dictionary)))
        votes = lambda x: reduce(lambda a, b: a + b, [_vote(tree, x) for tree in self.trees]) / len(self.trees)
        return F.transform(packed, votes)[0]


def _parse(text: str):
    """A tree from Spark's printed form: ``If (feature 2 <= 0.5)`` ... ``Else`` ... ``Predict: 1.0``."""
    lines = iter([line.strip() for line in text.splitlines()[1:] if line.strip()])

    def node():
        line = next(lines)
        if line.startswith("Predict"):
            return float(line.split(":")[1])
        feature, threshold = re.match(r"If \(feature (\d+) <= ([-\d.E]+)\)", line).groups()
        low = node()
        next(lines)
        return int(feature), float(threshold), low, node()

    return node()


def _vote(tree, features: Column) -> Column:
    if isinstance(tree, float):
        return F.lit(tree)
    feature, threshold, low, high = tree
    return F.when(features[feature] <= threshold, _vote(low, features)).otherwise(_vote(high, features))


def _judged(text: Column, forest: SecretForest) -> Column:
    return F.transform(_findings(text), lambda x: F.struct(
        x["value"].alias("value"), forest.probability(x["before"], x["value"], x["after"]).alias("score")))


def scan_secrets(docs: DataFrame, forest: SecretForest, least: float = 0.5, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per confirmed secret: id, candidate (its number in the text, from 1), length, value_sha256, score.

    The secrets themselves are not returned. Null and empty texts have none; a secret
    that occurs twice gives two rows, and so does a repeated document.
    """
    return (docs.select(id_column, F.posexplode(_judged(F.col(text_column), forest)).alias("place", "x"))
            .where(F.col("x.score") >= least)
            .select(id_column, (F.col("place") + 1).alias("candidate"), F.length("x.value").alias("length"),
                    F.sha2(F.col("x.value").cast("binary"), 256).alias("value_sha256"), F.col("x.score").alias("score")))


def mask_secrets(docs: DataFrame, forest: SecretForest, least: float = 0.5, text_column: str = "text") -> DataFrame:
    """``docs`` with every confirmed secret replaced by ``[SECRET]``; all other text and columns stay as they are."""
    text = F.col(text_column)
    marks = F.transform(_judged(text, forest), lambda x: F.when(x["score"] >= least, F.lit(MASK)).otherwise(x["value"]))
    between = F.split(text, CANDIDATE, -1)
    joined = F.array_join(F.flatten(F.transform(F.arrays_zip(between.alias("a"), F.concat(marks, F.array(F.lit(""))).alias("b")),
                                                lambda x: F.array(x["a"], x["b"]))), "")
    return docs.withColumn(text_column, F.when(text.rlike(CANDIDATE), joined).otherwise(text))


def look_alikes(findings: DataFrame, dictionary: list[str]) -> DataFrame:
    """Harmless values in the places of the secrets among ``findings``, labelled 0.

    Each is made of dictionary words and a number, like the placeholders, names and paths that
    people write where a key belongs. Private keys and values of a known key's form have none.
    """
    if not dictionary:
        return findings.limit(0)
    words = F.array(*map(F.lit, dictionary))
    word = lambda seed: F.element_at(words, (1 + F.pmod(F.xxhash64("value", "before", F.lit(seed)), F.lit(len(dictionary)))).cast("int"))
    sign = F.element_at(F.array(*map(F.lit, "-_/")), (1 + F.pmod(F.xxhash64("value"), F.lit(3))).cast("int"))
    number = F.pmod(F.xxhash64("before"), F.lit(2030)).cast("string")
    made = F.concat(*[x for i in range(4) for x in (word(i), sign)], number)
    return (findings.filter((F.col("secret") == 1) & ~F.col("value").rlike(KNOWN_KEYS) & ~F.col("before").rlike(BLOCK))
            .withColumn("value", made).withColumn("secret", F.lit(0)))


def train_on_corpus(docs: DataFrame, text_column: str = "text") -> SecretForest:
    """A forest for ``docs`` until reviewed findings exist.

    It learns from the corpus's findings as :func:`label_by_format` labels them, and from
    :func:`look_alikes`, whose label is certain.
    """
    findings = label_by_format(candidate_findings(docs, text_column))
    dictionary = common_words(docs, text_column)
    return SecretForest.train(findings.unionByName(look_alikes(findings, dictionary)), dictionary)
