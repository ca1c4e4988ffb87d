"""Finding personal data by patterns and by weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers.  Looser patterns propose addresses that are
spelled out and phone numbers without a country code.  A pattern labeler, a
gazetteer labeler and a context labeler vote on every match, or abstain.
Expectation maximisation over the counts of their vote patterns estimates how
reliable each labeler is; what the strict patterns are sure of anchors it.  Its
posteriors train a span classifier, which adds the matches' own form to the
votes and decides on the loose matches.  Strict matches stay.
"""

import math
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftprep.llm.storage import stored
from sftprep.llm.words import whole_text

KINDS = ("email", "ip", "card", "phone")
LOCAL = r"[A-Za-z0-9._%+-]"
LABEL = r"[A-Za-z0-9-]"
# Possessive quantifiers and look-behinds only save work on long runs: a match
# can begin nowhere else but at the start of a run or where the last one ended.
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
AT, DOT = r"\x20?[\[(]at[\])]\x20?", r"(?:\.|\x20?[\[(]dot[\])]\x20?)"
LOOSE = {
    "email": rf"(?<!{LOCAL}){LOCAL}++{AT}{LABEL}++(?:{DOT}{LABEL}++)++",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{2,5}\)|[0-9]{3,5})[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9A-Za-z-])",
}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Words before a match that speak for personal data of any kind, and against it.
CONTEXT_FOR = ("address", "call", "card", "cell", "contact", "dial", "e-mail", "email", "fax", "ip", "mail", "mobile",
               "phone", "reach", "ring", "sms", "tel", "telephone", "text", "visa", "whatsapp", "write")
CONTEXT_AGAINST = ("build", "case", "code", "figure", "id", "invoice", "isbn", "issn", "item", "model", "no", "order",
                   "page", "part", "ref", "reference", "release", "section", "serial", "sku", "table", "ticket", "tracking",
                   "version")
# Beginnings of card numbers of the large issuers.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
# Top-level domains: the common generic ones, then those of countries.
TOP_LEVEL = """
    com org net edu gov mil int info biz name pro io ai app dev online shop site store tech xyz me tv cc eu
    ad ae af ag al am ao ar at au az ba bb bd be bf bg bh bj bn bo br bs bt bw by bz ca cd cg ch ci cl cm cn co cr cu cv cy cz
    de dj dk dm do dz ec ee eg es et fi fj fr ga ge gh gm gn gr gt gy hk hn hr ht hu id ie il in iq ir is it jm jo jp ke kg kh
    km kr kw kz la lb lk lr ls lt lu lv ly ma md mg mk ml mm mn mo mr mt mu mv mw mx my mz na ne ng ni nl no np nz om pa pe pg
    ph pk pl pt py qa ro rs ru rw sa sb sc sd se sg si sk sl sn so sr sv sy sz td tg th tj tm tn to tr tt tw tz ua ug uk us uy
    uz va ve vn ye za zm zw
""".split()
# Calling codes of countries, and area codes of the North American plan or with a leading zero.
CALLING_CODES = (r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
                 r"|2[1-689][0-9]|3[578][0-9]|42[0-9]|5[09][0-9]|6[7-9][0-9]|8[0578][0-9]|9[679][0-9])")
AREA_CODES = r"^\(?(?:[2-9](?!11)[0-8][0-9]|0[1-9][0-9]{0,3})\b"
# How phone numbers without a country code are grouped: by 3, 3 and 4 digits, or by an area code and two groups.
GROUPED = r"^(?:\(?[0-9]{3}\)?[^0-9][0-9]{3}[^0-9][0-9]{4}|\(?0[0-9]{1,4}\)?[^0-9][0-9]{3,4}[^0-9][0-9]{3,5})$"
# Networks that name no one: this host, private, loopback, link-local and multicast addresses.
NO_HOST = r"^(?:0|10|127|22[4-9]|23[0-9]|192\.168|169\.254)\."

CONTEXT_CHARS = 40
MIN_PROBABILITY = 0.9
ROUNDS = 30
# How often each labeler is taken to be right before any vote is counted, as if seen on this many spans.  What stands
# before a number tells more than its form, which other numbers share.
TRUST, TRUST_SPANS = (0.8, 0.8, 0.9), 20
# Spans after which a form's own record outweighs what all loose spans of its kind are like.
FORM_SPANS = 20


def matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches of a pattern, each with the length of the text since the one before and its end."""
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda gap: F.struct(F.char_length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before")),
    )
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pair = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(hits)),
        hits,
        lambda gap, hit: F.struct(
            F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), gap["gap"].alias("gap"),
            gap["before"].alias("before"), hit.alias("value"),
        ),
    )
    return F.transform(pair, lambda m, i: F.struct(i.alias("no"), *[m[c].alias(c) for c in MATCH]))


MATCH = ("kind", "strict", "gap", "before", "value")


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a strict match passes the checks of its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"))
        .when(kind == "card", n.between(12, 19) & F.call_function("luhn_check", digits))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(True)
    )


def with_votes(spans: DataFrame) -> DataFrame:
    """Add the labelers' votes: 1 for personal data, -1 against, 0 for no opinion."""
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]", "")
    before = F.lower("before")
    well_formed = F.when(F.col("strict"), F.col("valid")).when(kind == "email", value.rlike("[A-Za-z]{2}$")).otherwise(value.rlike(GROUPED))
    known = (
        F.when(kind == "email", F.lower(F.regexp_extract(value, "[A-Za-z0-9-]+$", 0)).isin(TOP_LEVEL))
        .when(kind == "ip", ~value.rlike(NO_HOST))
        .when(kind == "card", digits.rlike(ISSUERS))
        .when(F.col("strict"), value.rlike(CALLING_CODES))
        .when(value.rlike(AREA_CODES), True)
    )
    return spans.withColumns({
        "by_pattern": F.when(well_formed, 1).otherwise(-1),
        "by_gazetteer": F.when(known, 1).when(~known, -1).otherwise(0),
        "by_context": F.when(before.rlike(rf"\b(?:{'|'.join(CONTEXT_AGAINST)})\b[^a-z]*$"), -1)
        .when(before.rlike(rf"\b(?:{'|'.join(CONTEXT_FOR)})\b"), 1).otherwise(0),
    })


VOTES = ("by_pattern", "by_gazetteer", "by_context")


def vote_log_odds(counts: dict[tuple, int], rounds: int = ROUNDS) -> dict[tuple[int, ...], float]:
    """Log-odds that a loose span is personal data, for each pattern of votes.

    ``counts`` has ``(strict, *votes)``.  Expectation maximisation for
    labelers that err independently and may abstain.  Strict spans are settled
    by their pattern, so they teach only how reliable the other labelers are.
    """
    loose = {tuple(votes) for strict, *votes in counts if not strict}
    odds = {votes: 0.0 for votes in loose}
    right = [[trust, trust] for trust in TRUST]
    prior = 0.0
    for _ in range(rounds):
        for votes in loose:
            odds[votes] = prior
            for (against, for_), vote in zip(right, votes):
                if vote:
                    odds[votes] += math.log(for_ / (1 - against)) if vote > 0 else math.log((1 - for_) / against)
        seen = [[TRUST_SPANS, TRUST_SPANS] for _ in VOTES]
        agreed = [[trust * TRUST_SPANS, trust * TRUST_SPANS] for trust in TRUST]
        yes = total = 0.0
        for (strict, *votes), n in counts.items():
            p = (votes[0] > 0) if strict else 1 / (1 + math.exp(-odds[tuple(votes)]))
            if not strict:
                yes, total = yes + n * p, total + n
            for i, vote in enumerate(votes):
                if vote and not (strict and i == 0):
                    for side, share in ((0, 1 - p), (1, p)):
                        seen[i][side] += n * share
                        agreed[i][side] += n * share * (vote > 0) if side else n * share * (vote < 0)
        right = [[a / s for a, s in zip(*both)] for both in zip(agreed, seen)]
        prior = math.log((yes + TRUST_SPANS / 2) / (total - yes + TRUST_SPANS / 2))
    return odds


def literal_map(values: dict, default: float, key: Column) -> Column:
    """Look a key up in a small map of constants."""
    if not values:
        return F.lit(default)
    table = F.create_map(*[F.lit(x) for x in chain(*values.items())])
    return F.coalesce(F.try_element_at(table, key), F.lit(default))


def form_of(kind: Column, value: Column) -> Column:
    """What the span classifier sees besides the votes: how many digits and groups a match has, and what parts them."""
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    groups = F.size(F.split(value, "[^A-Za-z0-9]+"))
    marks = F.array_join(F.array_sort(F.array_distinct(F.split(F.regexp_replace(value, "[A-Za-z0-9]", ""), ""))), "")
    named = {"digits": F.least(digits, F.lit(20)), "groups": F.least(groups, F.lit(8)), "marks": F.left(marks, F.lit(3))}
    return F.array(*[F.concat_ws(":", kind, F.lit(n), v.cast("string")) for n, v in named.items()])


def loose_span_probability(spans: DataFrame) -> Column:
    """Train the span classifier on voted spans; returns its probability for the loose ones as a column over them.

    Each form is weighed by how far its spans' posteriors lie from those of all
    loose spans of the kind.  Only counts reach the driver: at most 54 vote
    patterns for each kind, and a few hundred forms.
    """
    counts = spans.groupBy("kind", "strict", *VOTES).count().collect()
    odds = {}
    for kind in KINDS:
        own = {(r["strict"], *[r[v] for v in VOTES]): r["count"] for r in counts if r["kind"] == kind}
        odds |= {":".join([kind, *map(str, votes)]): x for votes, x in vote_log_odds(own).items()}
    by_votes = literal_map(odds, 0.0, F.concat_ws(":", "kind", *[F.col(v).cast("string") for v in VOTES]))
    forms = form_of(F.col("kind"), F.col("value"))
    sums = (
        spans.where(~F.col("strict")).select("kind", (1 / (1 + F.exp(-by_votes))).alias("p"), F.explode(forms).alias("form"))
        .groupBy("kind", "form").agg(F.sum("p").alias("yes"), F.count(F.lit(1)).alias("n")).collect()
    )
    weights = {}
    for kind in KINDS:
        own = [r for r in sums if r["kind"] == kind]
        mean = (sum(r["yes"] for r in own) + 0.5) / (sum(r["n"] for r in own) + 1)
        for r in own:
            share = (r["yes"] + FORM_SPANS * mean) / (r["n"] + FORM_SPANS)
            weights[r["form"]] = math.log(share / (1 - share)) - math.log(mean / (1 - mean))
    return 1 / (1 + F.exp(-F.aggregate(forms, by_votes, lambda total, form: total + literal_map(weights, 0.0, form))))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, ordered by start and then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``strict`` (found by a strict pattern and its checks) and ``value``.  Of
    the loose matches those stay that the classifier gives at least
    ``min_probability`` and that touch no strict span.  Null and empty texts
    have no spans; repeated rows and rows without id are documents of their
    own.  Other columns are ignored.

    Each text is searched once, by the task that reads it; only matches are shuffled.
    """
    text = whole_text(F.col(text_col))
    searches = [matches(text, k, p, strict=True) for k, p in STRICT.items()]
    searches += [matches(text, k, p, strict=False) for k, p in LOOSE.items()]
    rows = stored(
        docs.select(
            F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
            F.concat(*searches).alias("matches"),
        ),
        "personal_data_matches",
    )

    so_far = Window.partitionBy("row", "kind", "strict").orderBy("no")
    end = F.sum(F.col("gap") + F.char_length("value")).over(so_far).cast("long")
    found = rows.select("row", F.inline("matches")).withColumn("end", end)
    spans = found.withColumns({
        "start": F.col("end") - F.char_length("value"),
        "valid": F.col("strict") & is_valid(F.col("kind"), F.col("value")),
        "rank": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")),
    })
    voted = stored(with_votes(spans), "personal_data_votes")

    likely = voted.where(F.col("valid") | (~F.col("strict") & (loose_span_probability(voted) >= min_probability)))
    by_start = Window.partitionBy("row").orderBy("start")
    sure_end = F.max(F.when(F.col("strict"), F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    sure_start = F.min(F.when(F.col("strict"), F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    touched = F.coalesce(sure_end > F.col("start"), F.lit(False)) | F.coalesce(sure_start < F.col("end"), F.lit(False))
    apart = likely.withColumn("touched", touched).where(F.col("strict") | ~F.col("touched"))
    span = F.struct("start", "rank", "end", "kind", "strict", "value")
    ordered = apart.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("all"))
    shown = F.transform("all", lambda s: F.struct(*[s[c].alias(c) for c in SPAN]))
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string,strict:boolean,value:string>>")
    return rows.join(ordered, "row", "left").select("doc_id", F.coalesce(shown, none).alias("spans"))


SPAN = ("start", "end", "kind", "strict", "value")
