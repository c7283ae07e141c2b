"""Personal data in texts: e-mail and IP addresses, card and phone numbers, and identifiers known by their context."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.stats import join_small
from ledgerlens.session import ensure_checkpoint_dir
from ledgerlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep a search linear in texts of any length; matches are the same without.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

# Anything that could be an identifier: it holds a digit or @, and may go on with groups of digits.
MENTION = (r"(?<![A-Za-z0-9@._%+-])(?:" + PHONE + r"|[0-9]++(?:\.[0-9]++){3}(?![0-9A-Za-z@._%+-])"
           r"|(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9@(+](?:[A-Za-z0-9@._%+():-]*[A-Za-z0-9])?+"
           r"(?: [(]?[0-9](?:[0-9().-]*[0-9)])?+(?![A-Za-z@]))*+)")

CONTEXT_CHARACTERS = 60


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """True if the check digit of a number given as text is right."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _is_ip(c: Column) -> Column:
    return F.forall(F.split(c, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(c: Column) -> Column:
    return F.when(F.length(_digits(c)).between(16, 19), _luhn(_digits(c))).otherwise(False)


def _is_phone(c: Column) -> Column:
    return F.length(_digits(c)).between(8, 15)


# By kind: what a text must hold to be searched at all, the pattern, and the check of a match.
FORMS = {
    "email": ("@", EMAIL, lambda c: F.lit(True)),
    "ip": (".", IP, _is_ip),
    "card": (None, CARD, _is_card),
    "phone": ("+", PHONE, _is_phone),
}


def matches(text: Column, pattern: str) -> Column:
    """Where a pattern matches, left to right: structs of ``start``, ``end`` (exclusive), ``found`` and the text ``before``.

    One more struct stands for the text after the last match; its ``found`` is null.
    """
    gaps = F.split(text, pattern, -1)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.expr("cast(array() as array<struct<start: int, end: int, found: string, before: string>>)")

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["found"]), F.lit(0))
        place = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"),
                         F.substring(pair["gap"], -CONTEXT_CHARACTERS, CONTEXT_CHARACTERS).alias("before"))
        return F.struct(end.alias("end"), F.concat(state["out"], F.array(place)).alias("out"))

    return F.aggregate(pairs, F.struct(F.lit(0).alias("end"), none.alias("out")), add, lambda state: state["out"])


def known_forms(text: Column) -> Column:
    """Identifiers that their form gives away, by kind and place: structs of ``kind`` (place in KINDS), ``start``, ``end``."""
    none = F.expr("cast(array() as array<struct<kind: int, start: int, end: int>>)")
    found = []
    for i, kind in enumerate(KINDS):
        needed, pattern, check = FORMS[kind]
        good = F.filter(matches(text, pattern), lambda m: m["found"].isNotNull() & check(m["found"]))
        spans = F.transform(good, lambda m: F.struct(F.lit(i).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        worth = F.contains(text, F.lit(needed)) if needed else text.rlike("[0-9][ -]?[0-9]")
        found.append(F.when(worth, spans).otherwise(none))
    return F.concat(*found)


def _mentions(rows: DataFrame) -> DataFrame:
    """Every possible identifier in the texts, with its place, its form and the patterns of words around it.

    ``seed`` is its kind if the form gives it away; ``like`` lists the kinds that
    a less strict look allows.
    """
    found = rows.where(F.col("text").rlike("[0-9@]")).select("doc", "hash", matches(F.col("text"), MENTION).alias("m"))
    found = found.select("doc", "hash", F.posexplode("m").alias("i", "at"), F.get("m", F.col("i") + 1)["before"].alias("after"))
    x, digits = F.col("at.found"), F.length(_digits(F.col("at.found")))

    def whole(kind: str) -> Column:
        return x.rlike("^(?:" + FORMS[kind][1] + ")$") & FORMS[kind][2](x)

    seed = F.coalesce(*[F.when(whole(kind), i) for i, kind in enumerate(KINDS)])
    like = F.array_compact(F.array(
        F.when(F.contains(x, F.lit("@")), 0),
        F.when(x.rlike("^[0-9A-Fa-f]*(?:[.:][0-9A-Fa-f]*){3,7}$"), 1),
        F.when(x.rlike("^[0-9][0-9 -]*$") & digits.between(12, 19), 2),
        F.when(x.rlike("^[+(]?[0-9][0-9 ().-]*$") & digits.between(7, 15), 3)))
    before = F.regexp_extract_all(F.lower("at.before"), F.lit(r"\p{L}+"), F.lit(0))
    after = F.regexp_extract(F.lower("after"), r"^[^\p{L}]{0,3}(\p{L}+)", 1)
    last, one_more = F.try_element_at(before, F.lit(-1)), F.try_element_at(before, F.lit(-2))
    patterns = F.array_compact(F.array(
        F.concat(last, F.lit(" _")), F.concat(one_more, F.lit(" "), last, F.lit(" _")),
        F.concat(last, F.lit(" _ "), F.when(after != "", after))))
    return found.where(x.isNotNull()).select(
        "doc", "hash", "at.start", "at.end", F.lower(x).alias("identifier"), seed.alias("seed"),
        F.when(seed.isNull(), like).alias("like"), patterns.alias("patterns"))


def learn_identifiers(mentions: DataFrame, rounds: int = 3, min_confidence: float = 0.8) -> DataFrame:
    """Identifiers without a known form whose surroundings show what they are: ``identifier``, ``kind``, ``confidence``.

    A pattern is trusted for a kind by the share of its different identifiers
    that are of that kind, with one more counted against it. Identifiers of known
    form count in full, others half as much as the best pattern around them. Both
    are updated in turn, so that trust spreads along the graph of patterns and
    identifiers. Patterns that couldn't become confident even if all their
    doubtful identifiers were genuine are left out at once; among them are all
    common words.
    """
    edges = mentions.select(F.explode("patterns").alias("pattern"), "identifier", "seed", "like").distinct().checkpoint()
    size = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    doubtful = edges.where("seed IS NULL").select("pattern", "identifier", F.explode("like").alias("kind"))
    votes = (edges.where("seed IS NOT NULL").select("pattern", F.col("seed").alias("kind"), F.lit(1).alias("sure"))
             .unionByName(doubtful.select("pattern", "kind", F.lit(0).alias("sure")))
             .groupBy("pattern", "kind").agg(F.sum("sure").alias("seeds"), F.count("*").alias("all")))
    patterns = (votes.join(size, "pattern").where((F.col("seeds") > 0) & (F.col("all") > F.col("seeds")))
                .where((F.col("seeds") + F.col("all")) / 2 >= min_confidence * (F.col("size") + 1))
                .select("pattern", "kind", "seeds", "size", (F.col("seeds") / (F.col("size") + 1)).alias("trust")).checkpoint())
    links = join_small(doubtful, patterns.select("pattern", "kind"), ["pattern", "kind"], "inner").checkpoint()

    def judged() -> DataFrame:
        return (join_small(links, patterns.select("pattern", "kind", "trust"), ["pattern", "kind"], "inner")
                .groupBy("identifier", "kind").agg(F.max("trust").alias("confidence")))

    for _ in range(rounds if links.head(1) else 0):
        support = links.join(judged(), ["identifier", "kind"]).groupBy("pattern", "kind").agg(F.sum("confidence").alias("more"))
        trust = (F.col("seeds") + F.col("more") / 2) / (F.col("size") + 1)
        patterns = (patterns.join(support, ["pattern", "kind"])
                    .select("pattern", "kind", "seeds", "size", trust.alias("trust")).checkpoint())
    best = F.max(F.struct("confidence", (-F.col("kind")).alias("kind")))
    return (judged().where(F.col("confidence") >= min_confidence).groupBy("identifier").agg(best.alias("best"))
            .select("identifier", (-F.col("best.kind")).alias("kind"), "best.confidence"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with a column ``personal_data``: an array of structs, by kind and place.

    Each struct has ``kind`` (place in ``KINDS``), ``start`` and ``end`` in
    characters, the end exclusive, and ``by_form``. That is true for identifiers
    found by their form alone. The others are like one of these but miss its exact
    form, such as a phone number without country code. They are found by the words
    around them, see :func:`learn_identifiers`, and then wherever they occur. They
    never overlap identifiers of known form.

    A null or empty text has none. Rows with equal keys and texts get equal
    results, null keys included. A column named ``personal_data`` is replaced,
    all others stay as they are.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("doc"), F.xxhash64(text).alias("hash"), body.alias("text"))
    mentions = _mentions(rows).checkpoint()
    learned = learn_identifiers(mentions).checkpoint()
    places = (join_small(mentions.where("seed IS NULL"), learned, "identifier", "inner")
              .groupBy(F.col("doc").alias("_of_doc"), F.col("hash").alias("_of_hash"))
              .agg(F.collect_set(F.struct("kind", "start", "end")).alias("_learned")).checkpoint())
    kept = [c for c in docs.columns if c != "personal_data"]
    whole = docs.select(F.struct(*kept).alias("row"), F.col(key).alias("doc"), F.xxhash64(text).alias("hash"),
                        known_forms(body).alias("known"))
    joined = join_small(whole, places, F.col("doc").eqNullSafe(F.col("_of_doc")) & (F.col("hash") == F.col("_of_hash")))

    def apart(span: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))

    def spans(column: Column, by_form: bool) -> Column:
        return F.transform(column, lambda s: F.struct(s["kind"], s["start"], s["end"], F.lit(by_form).alias("by_form")))

    more = F.filter("_learned", apart)
    result = F.when(F.col("_learned").isNull(), spans(F.col("known"), True)).otherwise(
        F.array_sort(F.concat(spans(F.col("known"), True), spans(more, False))))
    return joined.select("row", result.alias("personal_data")).select("row.*", "personal_data")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many identifiers of each kind every document holds, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    known = F.filter("personal_data", lambda s: s["by_form"])

    def listed(spans: Column) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))

    def count(i: int) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == i)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", known.alias("known"), F.col("personal_data").alias("all")).select(
        "doc_id", *counts, F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("all")).alias("spans"))
