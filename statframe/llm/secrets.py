"""Secrets in documents: long opaque strings, with a random forest that removes false alarms.

Every long run of letters, digits and key characters is a candidate.  Most are
not secrets but long words, card numbers or paths.  A random forest tells them
apart by length, changes between kinds of characters, how much of the string
dictionary words cover, whether it looks like a path, and the words beside it.
It learns from labelled findings; ``certain_findings`` labels those of a corpus
whose format or assignment leaves no doubt, and the forest carries what these
have in common over to the rest.

Only SQL functions and MLlib run on the data.
"""

from __future__ import annotations

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statframe.llm.stages import join_sized, kept
from statframe.sources.tables import read_table

LEAST_CHARS = 16
#: At most so many labelled findings of each kind are learned from.
MAX_FINDINGS = 10_000
#: Common words; a key hardly ever spells several of them.
WORDS = ("and", "the", "ing", "tion", "ent", "for", "her", "ment", "able", "ver", "ein", "lich", "keit", "ung", "heit",
         "que", "eau", "elle", "ado", "cion", "http", "www", "com", "test", "example", "home", "user", "data", "file")
KEYWORDS = "key|secret|token|passw|pwd|credential|auth|bearer|private"
#: Formats and assignments that leave no doubt: provider prefixes, and an assigned value that has letters and digits.
CERTAIN = (r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^sk-[A-Za-z0-9_-]{20,}$|^xox[abprs]-[A-Za-z0-9-]{10,}$"
           r"|^glpat-[A-Za-z0-9_-]{20}$|^AIza[A-Za-z0-9_-]{35}$")
FEATURES = ("chars", "digit_share", "upper_share", "letter_digit_changes", "case_changes", "dictionary_share", "path_marks",
            "keyword_before", "assigned", "quoted", "long_word_beside")
_RUN = rf"[A-Za-z0-9_+/\-]{{{LEAST_CHARS},}}={{0,2}}"


def candidates(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and place, value, before, after of each candidate in ``docs`` (text).

    ``place`` is the number of the word that holds the value; ``before`` is the
    start of that word and up to two words before it.
    """
    # The words are bound to a lambda's variable: the optimizer would else split the text again for each word.
    found = docs.select(*keep, F.expr(rf"""transform(array(split(text, '[ \\t\\n\\x0B\\f\\r]+')), words -> transform(
        filter(sequence(0, size(words) - 1), i -> length(words[i]) >= {LEAST_CHARS} and words[i] rlike r'{_RUN}'),
        i -> struct(i as place, words[i] as word, get(words, i + 1) as after,
                    concat_ws(' ', get(words, i - 2), get(words, i - 1)) as earlier)))[0]""").alias("found"))
    each = found.select(*keep, F.explode_outer("found").alias("f")).where("f is not null").select(
        *keep, "f.*", F.explode_outer(F.array_distinct(F.regexp_extract_all("f.word", F.lit(f"({_RUN})"), 1))).alias("value"))
    return each.select(*keep, "place", "value", F.coalesce("after", F.lit("")).alias("after"), F.concat_ws(
        " ", "earlier", F.expr("substring(word, 1, instr(word, value) - 1)")).alias("before"))


def features(found: DataFrame) -> DataFrame:
    """``found`` with the numbers that the forest reads."""
    chars = F.length("value")

    def changes(one: str, other: str) -> F.Column:
        return F.regexp_count("value", F.lit(f"(?<=[{one}])[{other}]|(?<=[{other}])[{one}]")) / chars

    words = "|".join(sorted(WORDS, key=lambda w: (-len(w), w)))
    return found.withColumns({
        "chars": chars.cast("double"),
        "digit_share": F.regexp_count("value", F.lit("[0-9]")) / chars,
        "upper_share": F.regexp_count("value", F.lit("[A-Z]")) / chars,
        "letter_digit_changes": changes("A-Za-z", "0-9"),
        "case_changes": changes("a-z", "A-Z"),
        "dictionary_share": 1 - F.length(F.regexp_replace("value", f"(?i)({words})", "")) / chars,
        "path_marks": F.regexp_count("value", F.lit("[/_-]")) / chars,
        "keyword_before": F.col("before").rlike(f"(?i)({KEYWORDS})").cast("double"),
        "assigned": F.col("before").rlike("[=:]\\s*[\"']?$").cast("double"),
        "quoted": F.col("before").rlike("[\"']$").cast("double"),
        "long_word_beside": (F.length("after") >= LEAST_CHARS).cast("double"),
    })


def certain_findings(found: DataFrame) -> DataFrame:
    """``found`` of which the kind is certain, with ``is_secret`` 0 or 1.

    Secrets have a provider's format or are assigned to a keyword; findings
    without any digit, or of digits only, next to no keyword are not secrets.  All others stay unlabelled.
    """
    mixed = F.col("value").rlike("[A-Za-z]") & F.col("value").rlike("[0-9]")
    keyword = F.col("before").rlike(f"(?i)({KEYWORDS})")
    secret = F.col("value").rlike(CERTAIN) | (mixed & keyword & F.col("before").rlike("[=:]\\s*[\"']?$"))
    return found.withColumn("is_secret", F.when(secret, 1.0).when(~mixed & ~keyword, 0.0)).where("is_secret is not null")


def train(findings: DataFrame, max_findings: int = MAX_FINDINGS) -> Model | None:
    """A forest from labelled ``findings`` (value, before, after, is_secret); None unless both kinds occur.

    Equal values count once; at most ``max_findings`` of each kind are used, chosen by a hash.
    """
    each = findings.groupBy("value").agg(F.max(F.struct("is_secret", "before", "after")).alias("f")).select("value", "f.*")
    chosen = [each.where(F.col("is_secret") == k).orderBy(F.xxhash64("value"), "value").limit(max_findings) for k in (0, 1)]
    rows = kept(features(chosen[0].union(chosen[1])).select("is_secret", *FEATURES), "findings")
    if rows.select("is_secret").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="is_secret", featuresCol="features", numTrees=20, maxDepth=6, seed=7)
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))


def find_secrets(docs: DataFrame, *keep: str, findings: DataFrame | None = None) -> DataFrame:
    """Secrets in ``docs`` (text and the columns ``keep``): keep, place, value and score.

    The forest learns from ``findings``, or from the certain ones in ``docs``.
    Without findings of both kinds it cannot learn, and then those that
    ``certain_findings`` labels as secrets count, with score 1.  Null and empty texts
    have no candidates; repeated rows are reported each.
    """
    found = kept(candidates(docs, *keep), "candidates")
    forest = train(certain_findings(found) if findings is None else findings)
    if forest is None:
        return certain_findings(found).where("is_secret = 1").select(*keep, "place", "value", F.lit(1.0).alias("score"))
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features(found))
    scored = forest.transform(ready).withColumn("score", vector_to_array("probability")[1])
    return scored.where("score >= 0.5").select(*keep, "place", "value", "score")


def redact(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Where one secret holds another, the longer goes first, so it vanishes whole.
    """
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string"))
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *others).alias("row"), "text", key.alias("key"))
    values = find_secrets(rows, "key").groupBy("key").agg(F.collect_set(F.struct(F.length("value").alias("chars"), "value")).alias("found"))
    values = kept(values.select("key", F.sort_array("found", asc=False).alias("found")), "secrets")
    clean = F.coalesce(F.expr(f"aggregate(found, text, (t, v) -> replace(t, v.value, '{mark}'))"), "text")
    return join_sized(rows, values, "key").select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents; values are shown by their first characters and a digest."""
    found = find_secrets(read_table(spark, folder, "documents"), "doc_id")
    return found.select("doc_id", "place", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("begins"),
                        F.length("value").alias("n_chars"), F.sha2("value", 256).alias("value_sha256"), "score")
