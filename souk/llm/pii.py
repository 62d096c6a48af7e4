"""Personal data in whole texts: strict patterns, and boosted trees for what they miss.

Strict patterns with checks find well-formed e-mail addresses, IP addresses,
card and phone numbers; those always count. Loose generators propose whatever
looks similar: addresses with a written-out "at", numbers in groups. Trees that
know the format and the words before a candidate score those. They learn from
confirmed spans rewritten into loose forms, in their own surroundings, and a
threshold set for high precision selects. Everything but the training runs as
SQL expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm import trees
from souk.llm.common import staged, whole_text
from souk.llm.spans import SPAN, as_text, find_spans, in_order, overlaps

KINDS = ["email", "ip", "card", "phone"]
#: Fewer rewritten spans or unconfirmed candidates than this teach nothing.
LEAST_EXAMPLES = 30
TREES, DEPTH = 10, 3
#: Of the examples that pass the threshold, this share must be rewritten spans; doubtful ones do not count.
PRECISION = 0.98

# Every pattern starts where the last match ended or where no longer match could have begun, and never gives
# characters back, so its time is in proportion to the text.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_LOOSE_EMAIL = (r"(?i)(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[a-z0-9-]++"
                r"(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[a-z0-9-]++)++")
_LOOSE_NUMBER = r"(?:\G|(?<![0-9]))[+(]?[0-9]++(?:[\x20().-]{1,2}[0-9]++)++"

_CUES = ["mail|contact|kontakt|correo|courriel", r"tel|phone|call|mobil|fon\b|llam", "card|karte|visa|credit|tarjeta|carte",
         r"order|price|no\.|id|version|isbn|ref|total"]
#: So many of the cues announce personal data.
_ANNOUNCE = 3


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _octets_fit(text: Column) -> Column:
    """Parts of at most 255; leading zeros do not count towards a part's length."""
    plain = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.forall(F.split(text, r"\."), lambda part: (F.length(plain(part)) <= 3) & (F.substring(plain(part), 1, 3).cast("int") <= 255))


def strict_spans(rows: DataFrame, text: str) -> DataFrame:
    """Add the columns email, ip, card and phone."""
    rows = find_spans(rows, text, "email", _EMAIL, lambda hit: F.lit(True))
    rows = find_spans(rows, text, "ip", _IP, _octets_fit)
    rows = find_spans(rows, text, "card", _CARD, lambda hit: F.length(_digits(hit)).between(12, 19)
                      & F.call_function("luhn_check", _digits(hit)))
    return find_spans(rows, text, "phone", _PHONE, lambda hit: F.length(_digits(hit)).between(9, 15))


def _features(span: Column) -> Column:
    """Format and context of a candidate; nothing that the strict checks look at."""
    text, before = span["text"], F.lower(span["before"])
    count = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    values = [F.length(text), count("[0-9]"), count("[A-Za-z]"), count("[ ]"), count("[.]"), count("[-]"), count("[()]"),
              count("[@]"), *(before.rlike(cue) for cue in _CUES), before.rlike(r"[A-Za-z0-9]$")]
    return F.array(*(v.cast("double") for v in values))


def candidates(rows: DataFrame, text: str) -> DataFrame:
    """Add column loose: candidates of all kinds, which may overlap each other and the strict spans."""
    rows = find_spans(rows, text, "_mail", _LOOSE_EMAIL, lambda hit: F.lit(True))
    rows = find_spans(rows, text, "_number", _LOOSE_NUMBER, lambda hit: F.length(_digits(hit)).between(7, 19))
    named = F.transform(F.concat("_mail", "_number"), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.when(s["kind"] == "_mail", "email").when(s["text"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip")
        .when(F.length(_digits(s["text"])) >= 12, "card").otherwise("phone").alias("kind"),
        s["text"].alias("text"), s["before"].alias("before"), _features(s).alias("features")))
    return rows.withColumn("loose", named).drop("_mail", "_number")


def _loose_forms(span: Column) -> Column:
    """A strict span as people write it where no strict pattern finds it; none for IP addresses."""
    text = span["text"]
    name, host = F.substring_index(text, "@", 1), F.substring_index(text, "@", -1)
    mail = F.array(F.concat(name, F.lit(" [at] "), F.regexp_replace(host, r"\.", " [dot] ")), F.concat(name, F.lit("(at)"), host))
    number = F.when(span["kind"] == "phone", F.array(F.substring(text, 2, 64), F.regexp_replace(text, r"^\+[0-9]{1,3}(?=[\x20(.-])[\x20.-]*", ""))
                    ).when(span["kind"] == "card", F.array(F.regexp_replace(text, r"[\x20-]", "."))).otherwise(F.array().cast("array<string>"))
    return F.when(span["kind"] == "email", mail).otherwise(F.filter(number, lambda t: t.rlike(f"^{_LOOSE_NUMBER}$")
                  & ~t.startswith("+") & F.length(_digits(t)).between(7, 19)))


def _examples(known: Column, loose: Column) -> Column:
    """Rewritten strict spans with label 1, unconfirmed candidates with label 0.

    Of the latter, written-out addresses and numbers after a word that announces
    them are doubtful: they may well be personal data.
    """
    right = F.flatten(F.transform(known, lambda s: F.transform(_loose_forms(s), lambda t: F.struct(
        _features(F.struct(t.alias("text"), s["before"].alias("before"))).alias("features"),
        F.lit(1.0).alias("label"), F.lit(False).alias("doubtful")))))
    rest = F.filter(loose, lambda c: ~F.exists(known, lambda s: overlaps(s, c)))
    return F.concat(right, F.transform(rest, lambda c: F.struct(
        c["features"].alias("features"), F.lit(0.0).alias("label"),
        ((c["kind"] == "email") | F.lower(c["before"]).rlike("|".join(_CUES[:_ANNOUNCE]))).alias("doubtful"))))


class Model(NamedTuple):
    score: trees.Trees
    threshold: float


def train(docs: DataFrame) -> Model | None:
    """Trees and threshold from the examples of all documents; None if those are too few or all alike.

    Examples with the same features count as one row with a weight, however many documents there are.
    """
    checked = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = candidates(strict_spans(docs.select(checked.alias("checked"), whole_text().alias("text")), "text"), "text")
    examples = staged(found.select("checked", F.explode(_examples(F.concat(*KINDS), F.col("loose"))).alias("example"))
                      .groupBy("checked", "example.features", "example.label", "example.doubtful").agg(F.count("*").alias("n")), "pii-examples")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    right, doubtful, count = examples.agg(total(F.col("label") == 1), total(F.col("doubtful")), total(F.lit(True))).first()
    if min(right, count - right) < LEAST_EXAMPLES:
        return None
    # However common loose forms are, they do not outvote the rewritten spans.
    weight = F.col("n") * F.when(F.col("doubtful"), F.least(F.lit(1.0), F.lit(right / max(doubtful, 1)))).otherwise(1.0)
    model = trees.train(examples.where("not checked").withColumn("weight", weight), TREES, DEPTH, bins=32)
    score = F.expr(trees.probability_sql(model, [f"features[{i}]" for i in range(len(_CUES) + 9)]))
    steps = (examples.where("checked and not doubtful").groupBy(F.round(score, 2).alias("score"))
             .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("all")).orderBy(F.desc("score")).collect())
    right = total = 0.0
    threshold = 2.0
    for step in steps:
        right, total = right + step["right"], total + step["all"]
        if right >= PRECISION * total:
            threshold = step["score"] - 0.005
    return Model(model, threshold)


def find_personal_data(docs: DataFrame, text: str = "text", model: Model | None = None) -> DataFrame:
    """Add email, ip, card, phone (strict spans) and found (all spans in order) to ``docs``.

    Of overlapping candidates the better one stays, then the earlier, then the
    longer; strict spans always stay. Null texts have no spans.
    """
    rows = strict_spans(docs, text)
    known = F.concat(*KINDS)
    if model is None:
        return rows.withColumn("found", in_order(known, KINDS))
    score = trees.probability_sql(model.score, [f"c.features[{i}]" for i in range(len(_CUES) + 9)])
    scored = F.expr(f"transform(loose, c -> struct({score} as score, -c.start as start, c.end as end, c as span))")
    rows = candidates(rows, text).withColumn("loose", F.filter(scored, lambda c: (c["score"] >= model.threshold)
                                             & ~F.exists(known, lambda s: overlaps(s, c["span"]))))
    rank = lambda c: F.struct(c["score"], c["start"], c["end"])
    best = F.filter("loose", lambda c: ~F.exists("loose", lambda o: overlaps(o["span"], c["span"]) & (rank(o) > rank(c))))
    extra = F.transform(best, lambda c: F.struct(*(c["span"][n].alias(n) for n in ("start", "end", "kind", "text", "before"))))
    return rows.withColumn("found", in_order(F.concat(known, extra.cast(f"array<{SPAN}>")), KINDS)).drop("loose")


def personal_data(docs: DataFrame) -> DataFrame:
    """Every document's personal data: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the digest cover the strict spans, ``spans`` all of them.
    ``docs`` has doc_id and text; other columns are ignored. Null texts count as
    empty. Rows that repeat an id each get a row. An empty table gives no rows.
    """
    rows = docs.select("doc_id", whole_text().alias("text"))
    found = find_personal_data(rows, model=train(docs))
    return found.select("doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(as_text(in_order(F.concat(*KINDS), KINDS)), 256).alias("base_sha256"),
                        as_text(F.col("found")).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with each span replaced by its kind in brackets, all columns in place.

    Where spans overlap, one mark stands for all of them. A column n_chars, if there
    is one, is brought up to date. Null texts stay null.
    """
    found = find_personal_data(docs.select(F.struct("*").alias("_row"), F.col("text").alias("_text")), "_text", train(docs))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("_text"), state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"], F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                                                            state["text"].alias("text"))).otherwise(
            F.struct(span["end"].alias("at"), F.concat(state["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]")).alias("text")))

    clean = F.aggregate("found", start, add, lambda state: F.concat(state["text"], F.substring(
        F.col("_text"), state["at"] + 1, F.length("_text"))))
    rows = found.select("_row", F.when(F.size("found") > 0, clean).otherwise(F.col("_text")).alias("_text"))
    fresh = {"text": F.col("_text"), "n_chars": F.length("_text")}
    return rows.select(*((fresh[f.name].cast(f.dataType) if f.name in fresh else F.col("_row")[f.name]).alias(f.name)
                         for f in docs.schema))
