"""Allowing or blocking web addresses: host rules first, boosted trees on the look of the address for the rest.

The addresses that a rule decides are the labelled examples; trees trained on
their lexical features judge the addresses that no rule covers. Only built-in
functions and Spark's own tree learner are used.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import Workspace, small_enough
from transitlake.sources.tables import read_table

#: Host with its subdomains, beginning of the path, and verdict; the longest matching rule wins.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Most labelled addresses that the trees are fitted on; the choice is by hash, so it is the same on every run.
TRAINING_ROWS = 20_000
SMOOTHING = 20.0


def matching_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that covers an address, as a struct of rule and verdict; null if there is none."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Length, depth, digits, entropy and parameters of an address."""
    length = F.length(url)
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))
    characters = F.transform(F.array_distinct(F.split(url, "")), lambda c: (length - F.length(F.replace(url, c, F.lit("")))).cast("double"))
    spread = F.aggregate(F.filter(characters, lambda n: n > 0), F.lit(0.0), lambda total, n: total + n * F.log2(n))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return {
        "length": length.cast("double"),
        "depth": F.size(F.array_remove(F.split(path, "/"), "")).cast("double"),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(length, F.lit(1)),
        "entropy": F.when(length > 0, F.log2(length.cast("double")) - spread / length).otherwise(0.0),
        "parameters": F.when(query == "", 0.0).otherwise(count(query, "&") + 1.0),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "host_length": F.length(host).cast("double"),
        "hyphens": count(host, "-").cast("double"),
    }


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: tuple = RULES) -> DataFrame:
    """Verdict on every address: id, host, path, rule, verdict, and ``block_score`` of the trees; one row per input row.

    The host is what stands between ``://`` and the next ``/``, ``?`` or ``#``,
    with A-Z lower-cased; null addresses and those without ``://`` have an empty
    host and path. If the rules decide no address, or all in the same way, there
    is nothing to learn from: the other addresses then get that verdict, or
    ``allow``. Other columns are ignored.
    """
    work = Workspace(pages.sparkSession, "url-filter")
    url = F.coalesce(pages[url_col], F.lit(""))
    after = F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select(
        pages[id_col].alias("id"), url.alias("url"), F.translate(F.regexp_extract(after, r"\A([^/?#]*)", 1), upper, lower).alias("host"),
        F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1).alias("path"),
    ).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    measures = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    rows = work.store(parts.select(
        "id", "host", "path", "found", F.substring_index("host", ".", -1).alias("suffix"), F.xxhash64("url").alias("mark"),
        *(column.cast("double").alias(name) for name, column in measures.items())), "addresses")

    labelled = rows.where("found is not null").withColumn("label", (F.col("found.verdict") == "block").cast("double"))
    share = labelled.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        judged = rows.withColumn("block_score", F.lit(share or 0.0))
    else:
        suffixes = labelled.groupBy("suffix").agg(((F.sum("label") + SMOOTHING * share) / (F.count("*") + SMOOTHING)).alias("suffix_share"))
        suffixes = small_enough(work.store(suffixes, "suffixes"))
        with_share = lambda frame: frame.join(suffixes, "suffix", "left").fillna(share, ["suffix_share"])
        assemble = VectorAssembler(inputCols=[*measures, "suffix_share"], outputCol="features")
        sample = work.store(labelled.orderBy("mark", "id").limit(TRAINING_ROWS), "examples")
        learner = GBTClassifier(maxIter=15, maxDepth=4, maxBins=32, seed=11, subsamplingRate=1.0)
        model = learner.fit(assemble.transform(with_share(sample)).select("features", "label"))
        judged = model.transform(assemble.transform(with_share(rows))).withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce("found.verdict", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "block_score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page in ``folder``."""
    return judge_urls(read_table(spark, folder, "pages"))
