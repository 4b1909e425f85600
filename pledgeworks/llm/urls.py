"""Allow or block web addresses by rules, and by boosted trees where no rule fits.

The trees see only how an address is written: lengths, depth, share of digits,
entropy, parameters, and how often labelled addresses with the same ending
were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


#: The site list of the crawl.
RULES = (Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))
#: Words in the names of hosts known for spam; addresses of such hosts are the examples to block.
SPAM_WORDS = ("bets", "casino", "cheap", "loans", "pills", "porn", "spam", "viagra")
#: Labelled addresses that the trees are fitted on at most, on average.
TRAINING_ROWS = 100_000
#: Endings are counted in so many buckets, so their table has a fixed size.
BUCKETS = 1024
FEATURES = ["length", "host_length", "depth", "digits", "hyphens", "entropy", "parameters", "suffix_rows", "suffix_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null address and one without ``://``."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, parts, 2)


def fitting_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest fitting rule's name and verdict for ``host`` and ``path``; null without one.

    The rules are written into the plan, so this suits lists of up to some hundreds.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col("host") == r.host) | F.endswith(F.col("host"), F.lit("." + r.host))) & F.startswith(F.col("path"), F.lit(r.path))
        name, verdict = F.when(fits, r.host + r.path).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return name, verdict


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with the features of each address and its ending's bucket."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length
    entropy = F.aggregate(F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns({
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda p: p != "")).cast("double"),
        "digits": F.length(F.regexp_replace(url, "[^0-9]", "")) / length,
        "hyphens": F.length(F.regexp_replace("host", "[^-]", "")).cast("double"), "entropy": entropy,
        "parameters": F.length(F.regexp_replace(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), "[^=]", "")).cast("double"),
        "bucket": F.pmod(F.xxhash64(F.substring_index("host", ".", -1)), F.lit(BUCKETS)).cast("int"),
    })


def _with_suffixes(rows: DataFrame, suffixes: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(suffixes), "bucket", "left").fillna({"suffix_rows": 0.0, "suffix_blocked": 0.5})


def block_scores(urls: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``urls`` with ``blocked``: the trees' probability that an address is to be blocked.

    ``labelled`` has ``url``, ``host``, ``path`` and ``blocked`` (0 or 1); its other columns are not used. Labels of
    one kind only give that kind's value everywhere, and no labels give 0.
    """
    known = labelled.groupBy("blocked").count().collect()
    if len(known) < 2:
        return urls.withColumn("blocked", F.lit(float(known[0]["blocked"]) if known else 0.0))
    part = training_rows / sum(r["count"] for r in known)
    rows = lexical_features(labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("label")))
    suffixes = rows.groupBy("bucket").agg(
        F.log1p(F.count("*")).alias("suffix_rows"), ((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_blocked"))
    suffixes = urls.sparkSession.createDataFrame(suffixes.toArrow().to_pylist(), "bucket int, suffix_rows double, suffix_blocked double")
    sample = rows.where(F.pmod(F.xxhash64("url"), F.lit(1 << 30)) < int(part * (1 << 30)))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(
        vectors.transform(_with_suffixes(sample, suffixes)).select("features", "label"))
    scored = model.transform(vectors.transform(_with_suffixes(lexical_features(urls), suffixes)))
    return scored.select(*urls.columns, vector_to_array("probability")[1].alias("blocked"))


def judge(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[Rule] = RULES,
          spam_words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """``id, host, path, rule, verdict`` of every row: the longest rule's verdict, else the trees'.

    The trees learn from the addresses themselves, labelled by whether a word of ``spam_words`` stands
    alone in the host's name; the names' words are not among what the trees see.
    Null and empty addresses have an empty host and path and are judged like any other;
    repeated rows each return a row. No other column is read.
    """
    host, path = host_and_path(F.col(url_col))
    name, verdict = fitting_rule(rules)
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), host.alias("host"), path.alias("path"))
    urls = urls.withColumns({"rule": name, "ruled": verdict})
    labelled = urls.where("host <> ''").withColumn(
        "blocked", F.arrays_overlap(F.split("host", "[-.]"), F.array(*[F.lit(w) for w in spam_words])).cast("int"))
    scored = block_scores(urls, labelled)
    return scored.select("id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("blocked") > 0.5, "block").otherwise("allow")).alias("verdict"))


def url_report(pages: DataFrame) -> DataFrame:
    """The verdict on every page's address, with the rule that decided it if one did."""
    return judge(pages).withColumnRenamed("id", "page_id")
