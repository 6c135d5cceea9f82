"""Allow and block lists for URLs: a blocked Bloom filter first, an exact join after it.

A listed key is a canonical URL: a host and a path joined, such as
``example.org/en/``.  It covers its host, all subdomains and every path that
starts with its own.  A page's URL therefore has one candidate key for each
ending of its host and each listed path length.  Candidates are tested against a
Bloom filter whose bits for one key lie in a single 256-bit block; only possible
hits are joined with the list itself, which removes the false positives.

The filter's size is bounded, so it can be broadcast however long the list is; with
a fuller filter more candidates reach the join and the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantline.llm import bloom, tables

#: The house list: host, path, verdict.
HOUSE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _candidates(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every key that could cover a URL: host endings times path beginnings."""
    endings = F.transform(F.sequence(F.lit(1), F.size(F.split(host, r"\."))),
                          lambda i: F.call_function("substring_index", host, F.lit("."), -i))
    starts = F.transform(F.filter(F.array(*[F.lit(n) for n in lengths]), lambda n: n <= F.length(path)),
                         lambda n: F.substr(path, F.lit(1), n))
    both = F.flatten(F.transform(endings, lambda h: F.transform(starts, lambda p: F.concat(h, p))))
    return F.when(host != "", F.array_distinct(both))


def judge(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block); rows with
    a null are no rules.  The longest rule that covers a URL gives the verdict,
    and of two equal ones with different verdicts ``block``.  Pages that no rule
    covers are allowed, with a null ``rule``; so are URLs that are null or have
    no ``://``, whose host and path are empty.  Repeated pages give repeated rows.
    """
    listed = rules.where("host is not null and path is not null and verdict is not null") \
        .select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), F.col("verdict").alias("said"))
    facts = listed.agg(F.count(F.lit(1)).alias("keys"), F.collect_set("n").alias("lengths")).first()
    # Copies of a row meet again in the last step; the partition they come from keeps
    # a large group of copies apart.
    seen = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                        path_of(F.col(url_col)).alias("path"), F.spark_partition_id().alias("part"))
    none = F.lit(None).cast("struct<n:int,blocks:boolean,key:string>").alias("rule")
    rows = seen.select("*", F.lit(1).cast("long").alias("copies"), none)
    if facts["keys"]:
        candidates = seen.withColumn("candidate", F.explode(
            _candidates(F.col("host"), F.col("path"), sorted(facts["lengths"]))))
        key = F.col("candidate")
        hits = bloom.possible(candidates, key, listed, F.col("key"), facts["keys"]) \
            .join(listed, key == F.col("key")) \
            .select("id", "host", "path", "part", F.lit(0).cast("long").alias("copies"),
                    F.struct(F.length("key").alias("n"), (F.col("said") == "block").alias("blocks"), "key").alias("rule"))
        rows = rows.unionByName(hits)
    judged = rows.groupBy("id", "host", "path", "part").agg(F.sum("copies").alias("copies"), F.max("rule").alias("rule"))
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(
        F.col("id").alias(id_col), "host", "path", F.col("rule.key").alias("rule"),
        F.when(F.col("rule.blocks"), "block").otherwise("allow").alias("verdict"))


def page_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the house list says about every page."""
    rules = spark.createDataFrame(HOUSE_RULES, "host string, path string, verdict string")
    return judge(tables.read(spark, folder, "pages"), rules)
