"""Find personal data, and the words near it that give it away.

Email addresses, IPv4 addresses, payment cards and phone numbers are found by pattern. Removing
them is not enough where a word beside them reveals them: a name that hardly ever occurs but
next to one address. How much a word tells about an entity is its pointwise mutual information
with it over the whole corpus, as a share of the information content of the entity itself.
Words that reach the disclosure threshold are marked too, wherever they occur in the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.storage import stored
from sortiekit.operators.joins import broadcast_if_small

KINDS = ("email", "ip", "card", "phone", "term")
# A word within this many characters of an entity stands near it.
CONTEXT_CHARS = 60
# A word and an entity must meet in this many different surroundings.
MIN_CONTEXTS = 3
DISCLOSURE = 0.8
# Long arrays are built in blocks of so many items, long texts read in pieces of so many characters.
BLOCK = 256
PIECE_CHARS = 1024

# Marks a separator inside an address or a number. Texts that hold it get another character.
_JOINT = "\ue000"
_SPANS = "array<struct<start:int,end:int,value:string>>"
_LOCAL = f"[A-Za-z0-9._%+{_JOINT}-]"
_WORD = r"[\p{L}\p{N}]+"
# Each pattern starts a match at the start of a run only, which finds the same matches as
# trying every character and keeps long runs fast.
_EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]+{_JOINT}[A-Za-z0-9{_JOINT}-]+"
_IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = f"[0-9][0-9{_JOINT}]+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often the lambdas in ``use`` read it."""
    return F.transform(F.array(value), use)[0]


def _matches(text: Column, pattern: str | Column) -> Column:
    """All matches with their places in characters: array of (start, end, value).

    Adding to an array copies it, so matches are placed block by block and the blocks joined."""
    regex = F.lit(pattern)
    parts = F.arrays_zip(F.split(text, regex, -1).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("value"))

    def add(before: Column, part: Column) -> Column:
        begin = before["at"] + F.length(part["gap"])
        end = begin + F.length(part["value"])
        return F.struct(end.alias("at"), F.concat(before["found"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), part["value"].alias("value")))).alias("found"))

    def place(parts: Column) -> Column:
        def add_block(before: Column, block: Column) -> Column:
            start = F.struct(before["at"].alias("at"), F.array().cast(_SPANS).alias("found"))
            return _once(F.aggregate(F.slice(parts, block * BLOCK + 1, BLOCK), start, add), lambda done: F.struct(
                done["at"].alias("at"), F.concat(before["blocks"], F.array(done["found"])).alias("blocks")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
        blocks = F.sequence(F.lit(0), F.floor(F.size(parts) / BLOCK).cast("int"))
        return F.flatten(F.aggregate(blocks, start, add_block, lambda done: done["blocks"]))
    # The last gap has no match after it.
    return _once(F.filter(parts, lambda p: p["value"].isNotNull()), place)


def _luhn(digits: Column) -> Column:
    def value(digit: Column, place: Column) -> Column:
        d = digit.cast("int")
        return F.when(place % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def personal_data(text: Column) -> Column:
    """Spans of personal data, by start and then in the order email, ip, card, phone: array of
    (start, rank, kind, end, value), in characters from 0, end exclusive. Spans of different kinds
    may overlap. A null text has none."""
    text = F.translate(F.coalesce(text, F.lit("")), _JOINT, "\ue001")

    def kind(name: str, may_occur: Column, source: Column, pattern: str, valid) -> Column:
        found = F.when(may_occur, _matches(source, pattern)).otherwise(F.array().cast(_SPANS))
        rank = KINDS.index(name)
        return F.transform(F.filter(found, lambda m: valid(m["value"])), lambda m: F.struct(
            m["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(name).alias("kind"), m["end"].alias("end"),
            F.translate(m["value"], _JOINT, ".").alias("value")))

    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")
    joined = F.regexp_replace(text, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _JOINT)
    grouped = F.regexp_replace(text, "(?<=[0-9])[ -](?=[0-9])", _JOINT)
    return F.array_sort(F.concat(
        kind("email", text.contains("@"), joined, _EMAIL, lambda v: F.lit(True)),
        kind("ip", text.rlike(r"[0-9]\.[0-9]"), text, _IP, lambda v: v.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")),
        kind("card", text.rlike("[0-9]([ -]?[0-9]){13}"), grouped, _CARD,
             lambda v: F.length(digits(v)).between(14, 19) & _luhn(digits(v))),
        kind("phone", text.contains("+"), text, _PHONE, lambda v: F.length(digits(v)).between(10, 15))))


def _nearby_words(pieces: Column, span: Column) -> Column:
    """Whole words of three letters or more close to a span: array of (start, end, value).

    ``pieces`` is the text cut every PIECE_CHARS characters: finding a place in a whole text takes
    longer the further on it is."""
    def part(start: Column, length: Column) -> Column:
        first = F.floor(start / PIECE_CHARS).cast("int")
        near = F.concat(F.coalesce(F.get(pieces, first), F.lit("")), F.coalesce(F.get(pieces, first + 1), F.lit("")))
        return F.substring(near, start - first * PIECE_CHARS + 1, length)
    from_ = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    left, right = part(from_, span["start"] - from_), part(span["end"], F.lit(CONTEXT_CHARS))

    def words(side: Column, offset: Column, cut: Column) -> Column:
        return F.transform(F.filter(_matches(side, _WORD), lambda w: ~cut(w) & (w["end"] - w["start"] >= 3)), lambda w: F.struct(
            (w["start"] + offset).alias("start"), (w["end"] + offset).alias("end"), F.lower(w["value"]).alias("value")))
    return F.concat(words(left, from_, lambda w: (w["start"] == 0) & (from_ > 0)),
                    words(right, span["end"], lambda w: w["end"] == CONTEXT_CHARS))


def find_disclosures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = DISCLOSURE) -> DataFrame:
    """Personal data of every whole text, and all occurrences of the words that disclose some.

    Returns one row per input row: the id, and ``spans``, an array of (start, rank, kind, end,
    value) by start and rank, where disclosing words have the kind ``term``. Null texts have no
    spans. Other columns are not read. ``redact`` applies the spans to a text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", "text", personal_data(F.col("text")).alias("spans"))
    pieces = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    near = _once(F.when(F.size("spans") > 0, pieces), lambda p: F.transform("spans", lambda s: F.struct(
        F.xxhash64(s["kind"], F.lower(s["value"])).alias("entity"), _nearby_words(p, s).alias("words"))))
    found = stored(found.select("id", F.xxhash64("text").alias("key"), "spans", near.alias("near")), "personal-data")
    mentions = found.where(F.size("spans") > 0).select("id", "key", F.explode("near").alias("m")).select(
        "id", "key", "m.entity", F.xxhash64("m.words.value").alias("context"), F.explode("m.words").alias("word"))
    disclosing = _disclosing(docs.select(text.alias("text")), found, mentions, threshold)
    disclosing = stored(disclosing, "disclosing-terms")
    beside = mentions.join(disclosing, (F.col("entity") == F.col("e")) & (F.col("word.value") == F.col("term"))).select(
        "id", "key", "word")
    everywhere = _occurrences(docs.select(F.col(id_col).alias("id"), text.alias("text")), disclosing.select("term").distinct())
    terms = beside.unionByName(everywhere).groupBy(F.col("id").alias("_id"), F.col("key").alias("_key")).agg(
        F.collect_set(F.struct(
            F.col("word.start").alias("start"), F.lit(KINDS.index("term")).alias("rank"), F.lit("term").alias("kind"),
            F.col("word.end").alias("end"), F.lower("word.value").alias("value"))).alias("terms"))
    rows = found.join(terms, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left")
    # A word inside personal data goes with it.
    outside = F.filter("terms", lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", outside)))
    return rows.select(F.col("id").alias(id_col), spans.alias("spans"))


def _occurrences(texts: DataFrame, disclosing: DataFrame) -> DataFrame:
    """Every place where a text has a disclosing term as a whole word: rows (id, key, word)."""
    texts = texts.withColumn("key", F.xxhash64("text"))
    words = texts.select("id", "key", F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{N}]+"))).alias("word"))
    # The words as the text writes them, in upper or lower case.
    holding = words.join(broadcast_if_small(disclosing), F.lower("word") == F.col("term")).groupBy(
        F.col("id").alias("_id"), F.col("key").alias("_key")).agg(F.collect_set("word").alias("words"))
    holding = broadcast_if_small(stored(holding, "disclosed-texts"))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("words", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return texts.join(holding, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))).select(
        "id", "key", F.explode(_matches(F.col("text"), pattern)).alias("word"))


def _disclosing(texts: DataFrame, found: DataFrame, mentions: DataFrame, threshold: float) -> DataFrame:
    """Pairs (e, term) whose mutual information reaches the threshold."""
    together = mentions.select("entity", F.col("word.value").alias("term"), "id", "key", "context").distinct().groupBy(
        "entity", "term", "id", "key").agg(F.min("context").alias("context")).groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("n_both"), F.countDistinct("context").alias("contexts"))
    together = stored(together.where(F.col("contexts") >= MIN_CONTEXTS), "disclosure-candidates")
    entities = found.select(F.explode(F.array_distinct(F.col("near")["entity"])).alias("entity")).groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_entity"))
    candidates = together.select("term").distinct()
    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("term"))
    frequency = words.join(broadcast_if_small(candidates), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
    total = found.count()
    joined = together.join(entities, "entity").join(frequency, "term")
    mutual = F.log2(F.col("n_both") * F.lit(float(total)) / (F.col("n_term") * F.col("n_entity")))
    # An entity in every document carries no information that a word could disclose.
    content = F.log2(F.lit(float(total)) / F.col("n_entity"))
    return joined.where((content > 0) & (mutual >= threshold * content)).select(F.col("entity").alias("e"), "term")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets. Of overlapping spans the
    first counts, and what reaches beyond it is removed with it."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(before: Column, span: Column) -> Column:
        gap = F.substring(text, before["at"] + 1, span["start"] - before["at"])
        new = F.array(F.concat(gap, F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(before["at"], span["end"]).alias("at"), F.when(
            span["start"] >= before["at"], F.concat(before["parts"], new)).otherwise(before["parts"]).alias("parts"))
    return F.aggregate(spans, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.lit(2**31 - 1))))
