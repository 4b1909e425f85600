"""Find personal data in texts: by fixed forms, and by the words it stands behind.

Fixed forms find mail addresses, IP addresses, card and phone numbers. Other identifiers
have no form of their own, but their contexts do. From seed entities (what the
forms confirm, and long hexadecimal keys) a graph of contexts and the identifiers
found in them is scored in turns: a context is good if good identifiers stand in
it, an identifier is good if its contexts are. Whatever stands in a context of
high score is then reported too, seen before or not.

Everything runs as DataFrame expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import keyed, row_key, saved

#: Forms of the base kinds, in the order in which kinds are listed. They match what plain greedy patterns match, but
#: never give back characters, so long runs cost no more than their length.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What may be an identifier: eight characters or more with a digit among them.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{8,}+"
#: What an identifier stands behind.
CONTEXT = r"(?<!\p{L})\p{L}++[^\p{L}]*+$"
#: Identifiers that are seeds by their looks: hexadecimal keys.
KEY = "^[0-9a-f]{32,}$"
#: The order of kinds in results; secrets are found by context only.
KINDS = [*FORMS, "secret"]
#: Turns of scoring, the least score of a context, and the least number of distinct identifiers in it.
TURNS, SCORE, SUPPORT = 3, 0.6, 3
#: A text without any of these characters holds nothing to find.
ANY = "[0-9@]"

_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"


def _confirmed(kind: Column, found: Column) -> Column:
    """Whether a match of a form passes the rule of its kind."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    return (F.when(kind == "ip", found.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
            .when(kind == "card", F.length(digits).between(14, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(10, 15)).otherwise(True))


def _matches(texts: DataFrame) -> DataFrame:
    """``id, kind, start, end, found, context`` of every match of a form, and of identifiers (kind ``id``).

    Splitting at the matches gives the text before each, whose lengths add up to places. The context is
    the last word before a match with all that follows it, however far away that word is.
    """
    def looked_up(kind: str, form: str) -> Column:
        parts = F.split("text", form, -1)
        between = F.slice(parts, F.lit(1), F.size(parts) - 1)
        return F.struct(F.lit(kind).alias("kind"), F.arrays_zip(
            F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias("found"),
            F.transform(between, lambda t: F.length(t)).alias("gap"),
            F.transform(between, lambda t: F.lower(F.regexp_extract(t, CONTEXT, 0))).alias("context")).alias("matches"))

    rows = (texts.select("id", F.explode(F.array(*[looked_up(k, f) for k, f in {**FORMS, "id": IDENTIFIER}.items()])).alias("m"))
            .select("id", "m.kind", F.posexplode("m.matches").alias("n", "m"))
            .select("id", "kind", "n", "m.found", "m.gap", "m.context").where("found is not null").distinct())
    order = Window.partitionBy("id", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(order)
    return (rows.withColumn("end", end)
            .select("id", "kind", (F.col("end") - F.length("found")).alias("start"), "end", "found", "context"))


def good_contexts(edges: DataFrame, seeds: DataFrame, turns: int = TURNS, score: float = SCORE, support: int = SUPPORT) -> DataFrame:
    """``context, kind`` of the contexts that lead to one kind of identifier.

    ``edges`` has ``context, found``, each pair once; ``seeds`` has ``found, kind``. A context's score for
    a kind is the sum of its identifiers' scores over their number plus one; an identifier's is the mean over its
    contexts, and 1 for seeds.
    """
    edges = saved(edges.join(edges.groupBy("context").agg(F.count("*").alias("members")), "context")
                  .join(edges.groupBy("found").agg(F.count("*").alias("places")), "found"), "contexts")
    seeds = seeds.select("found", "kind", F.lit(1.0).alias("good")).distinct()
    known = seeds
    for turn in range(turns):
        contexts = (edges.join(known, "found").groupBy("context", "kind", "members")
                    .agg((F.sum("good") / (F.col("members") + 1)).alias("score")))
        if turn < turns - 1:
            spread = (edges.join(contexts.select("context", "kind", "score"), "context").groupBy("found", "kind", "places")
                      .agg((F.sum("score") / F.col("places")).alias("good")).select("found", "kind", "good"))
            known = saved(spread.unionByName(seeds).groupBy("found", "kind").agg(F.max("good").alias("good")), "identifiers")
    best = contexts.where((F.col("score") >= score) & (F.col("members") >= support))
    return best.groupBy("context").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, kind, start, end, base``: every span of personal data, in code points, end exclusive.

    ``base`` tells spans of fixed forms from those found by context, which never overlap
    the former. Null and empty texts have none. An id names one text: rows that repeat
    it with the same text have the same spans. No other column is read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where(F.col("text").rlike(ANY))
    found = saved(_matches(texts), "matches")
    base = found.where((F.col("kind") != "id") & _confirmed(F.col("kind"), F.col("found")))
    # Parts of a confirmed match, like the name in a mail address, are no identifiers of their own.
    loose = saved(found.where("kind = 'id' and context <> ''").alias("a").join(
        base.alias("b"), F.expr("a.id = b.id and b.start <= a.start and a.end <= b.end"), "left_anti"), "loose")
    seeds = base.select("found", "kind").unionByName(
        loose.where(F.col("found").rlike(KEY)).select("found", F.lit("secret").alias("kind")))
    edges = loose.select("context", "found").unionByName(base.where("context <> ''").select("context", "found")).distinct()
    contexts = good_contexts(edges, seeds)
    added = loose.drop("kind").join(contexts, "context").alias("a").join(
        base.alias("b"), F.expr("a.id = b.id and a.start < b.end and b.start < a.end"), "left_anti")
    columns = ["id", "kind", "start", "end"]
    return base.select(*columns, F.lit(True).alias("base")).unionByName(added.select(*columns, F.lit(False).alias("base")))


def span_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, and its spans as ``kind:start:end``.

    Spans go by start, then kind as in ``KINDS``; ``base_sha256`` is the digest of those of fixed forms.
    Rows that repeat an id each return a row for their own text.
    """
    number = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    span = F.struct("start", number.alias("number"), F.concat_ws(":", "kind", "start", "end").alias("name"))
    listed = lambda c: F.array_join(F.transform(F.array_sort(c), lambda s: s.getField("name")), ",")
    spans = saved(find_spans(keyed(docs, "doc_id", "text"), "row"), "spans").groupBy("id").agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in FORMS],
        listed(F.collect_list(F.when(F.col("base"), span))).alias("base_spans"), listed(F.collect_list(span)).alias("spans"))
    return docs.select(row_key(F.col("doc_id"), F.col("text")).alias("id")).join(spans, "id", "left").select(
        F.col("id.id").alias("doc_id"), *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in FORMS],
        F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"), F.coalesce("spans", F.lit("")).alias("spans"))


def mask_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents, with every span of personal data replaced by its kind in brackets, like ``[EMAIL]``.

    Where spans overlap, each character is replaced once. Rows that share an id, or have none, are each
    masked by their own text. Other columns stay as they are.
    """
    order = Window.partitionBy("id").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    spans = find_spans(keyed(docs, id_col, text_col), "row").withColumn("start", F.greatest("start", F.coalesce(F.max("end").over(order), F.lit(0))))
    masks = saved(spans.where("end > start").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind"))).alias("spans")), "masks")
    doc = lambda name: F.col("doc").getField(name)  # whatever the columns are called
    text, before = doc(text_col), F.concat(F.array(F.lit(0).cast("bigint")), F.transform("spans", lambda s: s.end))
    kept = F.transform("spans", lambda s, i: F.concat(
        F.substring(text, (F.get(before, i) + 1).cast("int"), (s.start - F.get(before, i)).cast("int")), F.lit("["), F.upper(s.kind), F.lit("]")))
    rest = F.substring(text, (F.element_at(before, -1) + 1).cast("int"), F.length(text))
    masked = F.when(F.col("spans").isNull(), text).otherwise(F.concat(F.array_join(kept, ""), rest))
    # Only texts that may hold something meet the spans, so the others are not shuffled.
    holds = F.coalesce(F.col(text_col).rlike(ANY), F.lit(False))
    met = docs.where(holds).select(F.struct("*").alias("doc")).join(masks.hint("shuffle_hash"), row_key(doc(id_col), text) == F.col("id"), "left")
    return docs.where(~holds).unionByName(met.select(*[(masked if c == text_col else doc(c)).alias(c) for c in docs.columns]))
