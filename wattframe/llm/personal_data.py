r"""Personal data in texts: rules propose spans, boosted trees decide on the doubtful ones.

All of it is DataFrame operations: regular expressions find spans, and the trees become
one SQL expression. No text makes the patterns backtrack far: repetitions are possessive,
and a run of characters is only tried from its start or from the end of the last match.

Spans of the strict rules that pass their checks always count. Loose rules propose more:
addresses written with "(at)", phone numbers without a country code. The trees are
trained on what the strict rules found in the same corpus, with the checks' verdicts as
labels and only format and context as features. A loose candidate counts from the score
at which held-out candidates are right often enough.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.shared import documents, durable, keeps_columns

KINDS = ("email", "ip", "card", "phone")
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+){1,8}+",
    "phone": r"(?<![0-9+(.-])(?<![0-9] )\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[.-][0-9]{4}(?![0-9.-])",
}
CHECKS = {
    "email": "true",
    "ip": "forall(split(hit, '[.]'), part -> coalesce(try_cast(part as bigint), 256) <= 255)",
    "card": "length(translate(hit, ' -', '')) <= 19 and luhn_check(translate(hit, ' -', ''))",
    "phone": "length(regexp_replace(hit, '[^0-9]', '')) between 9 and 15",
}
# What every match of a rule contains; a text without it needs no search.
NEEDS = {
    "email": "contains({0}, '@')",
    "ip": "{0} rlike '[0-9][.][0-9]'",
    "card": "{0} rlike '[0-9][ -]?[0-9][ -]?[0-9][ -]?[0-9]'",
    "phone": "contains({0}, '+')",
    "loose_email": "contains({0}, 'at)') or contains({0}, 'at]')",
    "loose_phone": "{0} rlike '[0-9][.-][0-9]'",
}
PRECISION = 0.98
FORMAT_TASKS = 4
SPAN = "struct<kind:string,start:int,end:int,valid:boolean,value:string,before:string,after:string>"
# Format and context of a candidate c, as numbers.
FEATURES = {
    "length": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "letters": "length(regexp_replace(c.value, '[^A-Za-z]', ''))",
    "groups": "size(regexp_extract_all(c.value, '[0-9]+', 0))",
    "cue": "int(lower(c.before) rlike '(mail|phone|tel|call|fax|contact|reach|address|host)[^a-z0-9]*$')",
    "opened": "int(c.before = '' or c.before rlike '[^A-Za-z0-9]$')",
    "closed": "int(c.after = '' or c.after rlike '^[^A-Za-z0-9]')",
}


def quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def with_spans(df: DataFrame, text: str, name: str, kind: str, pattern: str, check: str, needs: str) -> DataFrame:
    """Add a column of the pattern's matches, left to right, in code points with an exclusive end.

    The pieces between matches and the matches themselves add up to the positions.
    """
    hits = f"{name}_hits"
    df = df.withColumn(hits, F.expr(f"if({needs.format(text)}, regexp_extract_all({text}, {quoted(pattern)}, 0), cast(array() as array<string>))"))
    df = df.withColumn(f"{name}_gaps", F.expr(f"if(size({hits}) > 0, split({text}, {quoted(pattern)}, -1), array(''))"))
    placed = f"""aggregate(
        arrays_zip({hits}, {name}_gaps, slice({name}_gaps, 2, size({hits}))),
        named_struct('at', 0, 'out', cast(array() as array<{SPAN}>)),
        (a, x) -> if(x.{hits} is null, a, named_struct(
            'at', a.at + length(x.{name}_gaps) + length(x.{hits}),
            'out', concat(a.out, array(named_struct(
                'kind', '{kind}', 'start', a.at + length(x.{name}_gaps), 'end', a.at + length(x.{name}_gaps) + length(x.{hits}), 'valid', false,
                'value', x.{hits}, 'before', right(x.{name}_gaps, 20), 'after', left(x.`2`, 1)))))),
        a -> transform(a.out, s -> named_struct(
            'kind', s.kind, 'start', s.start, 'end', s.end, 'valid', {check.replace("hit", "s.value")},
            'value', s.value, 'before', s.before, 'after', s.after)))"""
    return df.withColumn(name, F.expr(placed)).drop(hits, f"{name}_gaps")


def with_candidates(df: DataFrame, text: str) -> DataFrame:
    """Add ``pii_strict`` and ``pii_loose``, all candidates of the rules, by kind and position."""
    df = df.withColumn("pii_text", F.coalesce(F.col(text), F.lit("")))
    for kind in KINDS:
        df = with_spans(df, "pii_text", f"pii_{kind}", kind, STRICT[kind], CHECKS[kind], NEEDS[kind])
    for kind in LOOSE:
        df = with_spans(df, "pii_text", f"pii_loose_{kind}", kind, LOOSE[kind], "false", NEEDS[f"loose_{kind}"])
    strict, loose = [f"pii_{kind}" for kind in KINDS], [f"pii_loose_{kind}" for kind in LOOSE]
    return df.withColumn("pii_strict", F.concat(*strict)).withColumn("pii_loose", F.concat(*loose)).drop("pii_text", *strict, *loose)


def tree_sql(node, features: Sequence[str]) -> str:
    """A regression tree's prediction as SQL over the features."""
    if node.subtreeDepth() == 0:
        return f"{node.prediction()}D"
    split = node.split()
    return f"if({features[split.featureIndex()]} <= {split.threshold()}D, {tree_sql(node.leftChild(), features)}, {tree_sql(node.rightChild(), features)})"


def count_formats(candidates: DataFrame) -> DataFrame:
    """How many distinct candidates of ``pii_strict`` share each set of features, label and half.

    Features are small numbers, so these rows stay few however many candidates there are.
    """
    spans = candidates.select(F.explode("pii_strict").alias("c")).select("c").distinct()
    features = [F.expr(f"double({sql})").alias(name) for name, sql in FEATURES.items()]
    rows = spans.select(F.pmod(F.xxhash64("c"), F.lit(2)).alias("half"), F.expr("double(c.valid)").alias("label"), *features)
    return rows.groupBy("half", "label", *FEATURES).agg(F.count("*").cast("double").alias("n"))


def tree_bins(rows: int) -> int:
    """Bins per feature with which Spark's trees place their splits by all rows.

    Beyond 10,000 rows they would look at a sample of as many rows as the square of the bins.
    """
    return 32 if rows <= 10_000 else math.isqrt(rows) + 1


def fit_trees(formats: DataFrame, features: Sequence[str]) -> str:
    """Boosted trees for the label, as SQL in which ``features`` stand for the features in order."""
    assembled = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(formats)
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=tree_bins(formats.count()), seed=1, weightCol="n").fit(assembled)
    trees = zip(model.treeWeights, model._java_obj.trees(), strict=True)
    return " + ".join(f"{weight}D * {tree_sql(tree.rootNode(), features)}" for weight, tree in trees)


def fit_score(candidates: DataFrame) -> tuple[str, float]:
    """Boosted trees as a SQL score of a candidate c, and the score from which it counts.

    ``candidates`` has ``pii_strict``. All distinct candidates are used: each half is scored
    by trees that learned from the other half, which gives the threshold, and the returned
    score learned from both. With verdicts of one kind only in a half there is nothing to
    learn, and no score is high enough.
    """
    # Few rows that the trees read a hundred times: more tasks would only add memory and time.
    formats = durable(count_formats(candidates).coalesce(FORMAT_TASKS))
    if formats.select("half", "label").distinct().count() < 4:
        return "0D", 1.0
    halves = [formats.where(F.col("half") == half) for half in (0, 1)]
    # Rounded down, so that a candidate with the very score that sets the threshold reaches it.
    scores = [F.expr(f"floor(({fit_trees(half, [*FEATURES])}) * 1000) / 1000D").alias("score") for half in halves]
    held = halves[0].select("label", "n", scores[1]).union(halves[1].select("label", "n", scores[0]))
    above = Window.orderBy(F.col("score").desc())
    right = held.groupBy("score").agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
    right = right.select("score", (F.sum("right").over(above) / F.sum("n").over(above)).alias("precision"))
    lowest = right.where(F.col("precision") >= PRECISION).agg(F.min("score")).first()[0]
    return (fit_trees(formats, [*FEATURES.values()]), float(lowest)) if lowest is not None else ("0D", 1.0)


def accepted(score: str, least: float) -> str:
    """SQL for all accepted spans of a row, by kind as listed, then position."""
    place = "array_position(array('email', 'ip', 'card', 'phone'), s.kind)"
    chosen = f"concat(filter(pii_strict, c -> c.valid), filter(pii_loose, c -> {score} >= {least}D))"
    return f"transform(array_distinct(array_sort(transform({chosen}, s -> named_struct('place', {place}, 'start', s.start, 'end', s.end, 'kind', s.kind)))), s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end))"


LISTED = "array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``,
    ``base`` (spans of the strict rules that pass their checks) and ``spans`` (these and the
    accepted loose ones), arrays of kind, start and end in code points. Spans of different
    kinds may overlap. Null and empty texts have none; repeated rows are found repeatedly.
    """
    found = durable(with_candidates(docs.select("doc_id", "text"), "text").drop("text"))
    spans = F.expr(accepted(*fit_score(found)))
    return found.select("doc_id", F.expr("transform(filter(pii_strict, c -> c.valid), s -> named_struct('kind', s.kind, 'start', s.start, 'end', s.end))").alias("base"), spans.alias("spans"))


@keeps_columns("text")
def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets; all columns stay.

    Overlapping spans become one replacement with the first one's kind. Null stays null.
    """
    score = fit_score(with_candidates(docs.select("text"), "text").select("pii_strict"))
    found = with_candidates(docs, "text").withColumn("pii_spans", F.expr(f"array_sort(transform({accepted(*score)}, s -> named_struct('start', s.start, 'end', s.end, 'kind', s.kind)))"))
    merged = """aggregate(pii_spans, cast(array() as array<struct<start:int,end:int,kind:string>>), (out, s) ->
        if(size(out) > 0 and s.start < element_at(out, -1).end,
           concat(slice(out, 1, size(out) - 1), array(named_struct('start', element_at(out, -1).start, 'end', greatest(s.end, element_at(out, -1).end), 'kind', element_at(out, -1).kind))),
           concat(out, array(s))))"""
    found = found.withColumn("pii_spans", F.expr(f"if(size(pii_spans) > 0, {merged}, pii_spans)"))
    pieces = """concat(
        transform(pii_spans, (s, i) -> concat(substring(text, if(i = 0, 0, pii_spans[i - 1].end) + 1, s.start - if(i = 0, 0, pii_spans[i - 1].end)), '[', upper(s.kind), ']')),
        array(substring(text, element_at(pii_spans, -1).end + 1)))"""
    return found.withColumn("text", F.expr(f"if(size(pii_spans) > 0, array_join({pieces}, ''), text)")).select(docs.columns)


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, a digest of the strict rules' spans, and all spans of every document."""
    found = find_personal_data(documents(spark, sf_dir))
    counts = [F.expr(f"bigint(size(filter(base, s -> s.kind = '{kind}')))").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(LISTED.format(spans="base")), 256).alias("base_sha256"), F.expr(LISTED.format(spans="spans")).alias("spans"))
