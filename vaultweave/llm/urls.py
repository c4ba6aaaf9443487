"""URL filters: host and path rules first, and boosted trees over lexical features where no rule fits.

The trees learn from the URLs that rules do decide.  Everything runs as DataFrame functions and Spark's
own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultweave.llm.frames import saved

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ["length", "host_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters", "suffix_share", "suffix_count"]
FEW_SUFFIXES = 100_000  # a table of so many is sent to every task; Spark plans the join of a larger one


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased in A-Z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, UPPER.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that starts with the rule's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of each url; ``suffix`` is the host's last label.  A null url counts as empty."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda sum_, c: sum_ - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))
    return urls.withColumns({
        "suffix": F.substring_index("host", ".", -1), "length": F.length(url), "host_length": F.length("host"),
        "depth": F.size(F.split("path", "/")), "labels": F.size(F.split("host", r"\.")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "hyphens": F.regexp_count(F.col("host"), F.lit("-")), "entropy": entropy, "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*="))})


def judge(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id", url_column: str = "url", sample: int = 20_000,
          trees: int = 12, depth: int = 3) -> DataFrame:
    """For each page: ``id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` (allow or block).

    ``rules`` maps ``host/path`` to a verdict.  The trees learn from at most ``sample`` of the URLs that
    rules decide, picked by a hash; how common a suffix is counts over all pages.  If rules decide none, or all alike, the rest is allowed.
    """
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    urls = urls.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    blocked = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])

    known = with_features(urls.where(F.col("rule").isNotNull())).withColumn("label", blocked.cast("double"))
    known = known.orderBy(F.xxhash64("url"), "id").limit(sample).cache()
    try:
        seen = known.agg(F.count("*").alias("n"), F.avg("label").alias("mean")).first()
        if not seen["n"] or seen["mean"] in (0.0, 1.0):
            return urls.select("id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"))
        # share of blocked urls under a suffix, drawn to the overall share where few are known
        shares = known.groupBy("suffix").agg(((F.sum("label") + 20 * seen["mean"]) / (F.count("*") + 20)).alias("suffix_share"))
        shares = shares.sparkSession.createDataFrame(shares.collect(), shares.schema)  # at most ``sample`` rows
        counts = saved(urls.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(F.log1p(F.count("*")).alias("suffix_count")))
        suffixes = counts.join(F.broadcast(shares), "suffix", "left").fillna({"suffix_share": seen["mean"]})
        suffixes = F.broadcast(suffixes) if counts.count() <= FEW_SUFFIXES else suffixes
        add = lambda df: df.join(suffixes, "suffix", "left")
        vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7).fit(vector.transform(add(known)).select("features", "label"))
    finally:
        known.unpersist()
    judged = model.transform(vector.transform(add(with_features(urls))))
    verdict = F.when(F.col("rule").isNull(), F.col("prediction") == 1.0).otherwise(blocked)
    return judged.select("id", "host", "path", "rule", F.when(verdict, "block").otherwise("allow").alias("verdict"))
