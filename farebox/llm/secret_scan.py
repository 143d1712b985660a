"""Secret scans: fixed patterns and a battery of randomness tests.

Known kinds of secrets are found by pattern.  Other long tokens are tested for randomness: their
characters name an encoding, and three tests ask whether the token could be a uniform draw from
that encoding's alphabet.  Tokens that a false-discovery procedure cannot tell from random draws
are reported as secrets too, if they mix letters and digits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.text import stored

VALUE = r"[A-Za-z0-9+/_.=-]"
ASSIGN = rf"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)"""
#: The least lengths stand in these two patterns: a run that is too short cannot hold a longer one.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
LEAST_VALUE = 12
TOKEN = r"[A-Za-z0-9+/_-]{20,}"

#: Kinds in the order in which spans that start at one place are listed.
KINDS = ("assign", "access", "hex", "random")


@dataclass(frozen=True)
class Encoding:
    """An alphabet of `size` characters, `small` of them a-z and `large` of them A-Z."""

    name: str
    pattern: str
    size: int
    small: int
    large: int


#: Narrowest first.
ENCODINGS = (
    Encoding("base16", "^([0-9a-f]+|[0-9A-F]+)$", 16, 6, 0),
    Encoding("base32", "^[A-Z2-7]+$", 32, 0, 26),
    Encoding("base36", "^[a-z0-9]+$", 36, 26, 0),
    Encoding("base62", "^[A-Za-z0-9]+$", 62, 26, 26),
    Encoding("base64", "^[A-Za-z0-9+/_-]+$", 66, 26, 26),
)
FALSE_DISCOVERY_RATE = 0.05
LENGTH_BANDS = (32, 48, 64, 128)
LEAST_P = 1e-12
#: Matches whose places are added up together.
BLOCK = 256
P_STEPS = 200


def _once(value: Column, use) -> Column:
    """Apply `use` to a value that is computed once; what a function of a list's items refers to is computed for each item."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, pattern: str, kind: str, keep=lambda match: F.lit(True)) -> Column:
    """Start, end, kind and text of the leftmost non-overlapping matches, counted in code points.

    The text between the matches gives their places: each match starts after all gaps and matches
    before it.  Lengths are added up by block first and then within blocks, as adding to a long list
    copies it.
    """
    empty = F.array().cast("array<struct<start:int,end:int,kind:int,match:string>>")
    gaps, matches = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    order = KINDS.index(kind)

    def add(seen: Column, pair: Column, before: Column) -> Column:
        start = F.coalesce(F.try_element_at(seen, F.lit(-1))["end"], before) + F.length(pair["gap"])
        return F.concat(
            seen,
            F.array(F.struct(start.alias("start"), (start + F.length(pair["match"])).alias("end"), F.lit(order).alias("kind"), pair["match"].alias("match"))),
        )

    def placed(blocks: Column) -> Column:
        sizes = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["match"])))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda b, before: F.aggregate(b, empty, lambda seen, p: add(seen, p, before))))

    def blocks(pairs: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(pairs), F.lit(BLOCK)), lambda first: F.slice(pairs, first, F.lit(BLOCK)))

    def joined(gaps: Column, matches: Column) -> Column:
        return F.zip_with(F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match")))

    pairs = _once(matches, lambda m: joined(gaps, m))
    found = F.filter(_once(_once(pairs, blocks), placed), lambda s: keep(s["match"]))
    return F.when(F.rlike(text, F.lit(pattern)), found).otherwise(empty)


def _long_value(match: Column) -> Column:
    return F.length(F.regexp_extract(match, ASSIGN, 1)) >= LEAST_VALUE


def _mixed(match: Column) -> Column:
    return F.rlike(match, F.lit("[0-9]")) & F.rlike(match, F.lit("[A-Za-z]"))


def _tokens(piece: Column) -> Column:
    """Long tokens of a piece of text (text, start) that no other pattern matches, with their places in the whole text."""
    found = spans(piece["text"], TOKEN, "random", lambda m: _mixed(m) & ~F.rlike(m, F.lit(HEX)) & ~F.rlike(m, F.lit(ACCESS)))
    return F.transform(found, lambda s: F.struct((s["start"] + piece["start"]).alias("start"), (s["end"] + piece["start"]).alias("end"), s["kind"].alias("kind"), s["match"].alias("match")))


def _upper_tail(z: Column) -> Column:
    """The chance of a standard normal value above z, by the logistic approximation."""
    return 1 / (1 + F.exp(0.07056 * F.pow(z, F.lit(3.0)) + 1.5976 * z))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _kind(code: Column) -> Column:
    return F.when(code >= 97, 2).when(code >= 65, 1).otherwise(0)


def randomness(tokens: DataFrame) -> DataFrame:
    """Add encoding, band and step to tokens (match): how odd each is among uniform random draws.

    The narrowest alphabet that holds all characters is the encoding.  Chi-squared compares the
    characters' counts with equal shares, the runs test counts the changes between small letters,
    capitals and other characters, and serial correlation compares neighbours.  The smallest of the
    three chances, times three, is the p-value; `step` is its logarithm in `P_STEPS` equal steps.
    """
    name, size = F.lit(None).cast("string"), F.lit(None).cast("double")
    small, large = F.lit(None).cast("double"), F.lit(None).cast("double")
    for encoding in reversed(ENCODINGS):
        fits = F.rlike("match", F.lit(encoding.pattern))
        name = F.when(fits, encoding.name).otherwise(name)
        size = F.when(fits, float(encoding.size)).otherwise(size)
        small = F.when(fits, encoding.small / encoding.size).otherwise(small)
        large = F.when(fits, encoding.large / encoding.size).otherwise(large)
    codes = F.transform(F.split("match", ""), lambda c: F.ascii(c).cast("double"))
    drawn = tokens.withColumns({"encoding": name, "size": size, "small": small, "large": large, "codes": codes})
    drawn = drawn.withColumns({"n": F.size("codes").cast("double"), "mean": _total(F.col("codes")) / F.size("codes")})
    n, size, mean = F.col("n"), F.col("size"), F.col("mean")

    def times(code: Column) -> Column:
        return F.size(F.filter("codes", lambda other: other == code)).cast("double")

    def neighbours(join) -> Column:
        return F.zip_with(F.slice("codes", F.lit(1), F.size("codes") - 1), F.slice("codes", F.lit(2), F.size("codes") - 1), join)

    squares = _total(F.transform(F.array_distinct("codes"), lambda c: times(c) * times(c)))
    uneven = (size * squares / n - n - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

    rest = 1 - F.col("small") - F.col("large")
    change = 1 - F.col("small") * F.col("small") - F.col("large") * F.col("large") - rest * rest
    changes = _total(neighbours(lambda a, b: F.when(_kind(a) != _kind(b), 1.0).otherwise(0.0)))
    few_runs = ((n - 1) * change - changes) / F.sqrt((n - 1) * change * (1 - change))

    spread = _total(F.transform("codes", lambda c: (c - mean) * (c - mean)))
    products = _total(neighbours(lambda a, b: (a - mean) * (b - mean)))
    serial = F.abs(products) * F.sqrt(n) / F.greatest(spread, F.lit(1.0))

    p_value = 3 * F.least(_upper_tail(uneven), _upper_tail(few_runs), 2 * _upper_tail(serial), F.lit(1 / 3))
    band = sum((F.when(n >= longer, 1).otherwise(0) for longer in LENGTH_BANDS), F.lit(0))
    step = F.floor((1 + F.log10(F.greatest(p_value, F.lit(LEAST_P))) / -math.log10(LEAST_P)) * P_STEPS)
    return drawn.withColumns({"band": band, "step": step.cast("int")}).drop("size", "small", "large", "codes", "n", "mean")


def rejected_steps(tested: DataFrame) -> DataFrame:
    """For each encoding and length band, the largest step at which tokens are rejected as random draws.

    This is the Benjamini-Hochberg rule on p-values rounded up to whole steps, so that the ranked
    table has a fixed greatest size however many tokens there are.  Bands keep the many short
    tokens from setting the limit for the long ones.
    """
    own = Window.partitionBy("encoding", "band")
    counts = tested.groupBy("encoding", "band", "step").agg(F.count("*").alias("n"))
    ranked = counts.withColumns({"rank": F.sum("n").over(own.orderBy("step")), "all": F.sum("n").over(own)})
    upper = F.pow(F.lit(LEAST_P), 1 - (F.col("step") + 1) / P_STEPS)
    passed = ranked.where(upper <= FALSE_DISCOVERY_RATE * F.col("rank") / F.col("all"))
    return passed.groupBy("encoding", "band").agg(F.max("step").alias("limit"))


def _listed(found: Column) -> Column:
    """kind:start:end of spans, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in each text of `docs` (doc_id, text).

    Returns, one row for each input row: doc_id; n_assign, n_access and n_hex, the numbers of
    pattern matches; base_sha256, the SHA-256 of their list; spans, the list of these and of the
    random-looking tokens apart from them.  A list holds kind:start:end in code points, end
    exclusive, by start and then kind, comma-joined.  A null or empty text has none.  Repeated rows
    are scanned each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    others = F.concat(spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    matched = docs.select("doc_id", text.alias("text"), spans(text, ASSIGN, "assign").alias("assigned"), others.alias("others"))
    # Tokens are looked for between assignments; those that hold another match are known already.
    starts = F.concat(F.array(F.lit(0)), F.transform("assigned", lambda s: s["end"]))
    pieces = F.zip_with(F.split("text", ASSIGN), starts, lambda piece, start: F.struct(piece.alias("text"), start.alias("start")))
    tokens = F.flatten(F.transform(F.filter(pieces, lambda p: F.rlike(p["text"], F.lit(TOKEN))), _tokens))
    base = F.concat(F.filter("assigned", lambda s: _long_value(s["match"])), "others")
    scanned = stored(matched.select("doc_id", F.monotonically_increasing_id().alias("row"), base.alias("base"), tokens.alias("tokens")))

    tested = randomness(scanned.select("row", F.explode("tokens").alias("token")).select("row", "token.*"))
    limits = F.broadcast(rejected_steps(tested))  # at most one row for each encoding and length band
    secrets = (
        tested.join(limits, ["encoding", "band"], "left")
        .where(F.col("step") > F.coalesce("limit", F.lit(-1)))
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "end", "kind", "match")).alias("random"))
    )

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return scanned.join(secrets, "row", "left").select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.when(F.col("random").isNull(), F.col("base")).otherwise(F.concat("base", "random"))).alias("spans"),
    )
