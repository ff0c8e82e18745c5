"""Finds credentials in texts with DataFrame functions alone.

Three kinds have a fixed form: assignments to names like `password`, access keys, and long
hexadecimal strings. The fourth kind, `random`, is any other long token with letters and digits
that looks randomly drawn. For it each token's encoding is inferred, and three tests ask whether
the characters could be independent uniform draws from that alphabet: chi-squared on their
counts, Wald-Wolfowitz runs above and below the alphabet's middle, and serial correlation.

Ordinary tokens fail the tests. Among all candidates of one length class, Benjamini-Hochberg
bounds the expected share of truly random tokens among those that are dismissed as ordinary, so
long tokens, where the tests are sharp, and short ones each get their own limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"  # a run is matched whole, so shorter runs have no match
#: A whole run of token characters with a digit, a letter and 20 characters or more.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
ALPHA = 0.01
#: Alphabets by encoding, the narrowest first; a token has the first that fits.
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = (
    ("^[0-9a-f]+$", DIGITS + "abcdef"),
    ("^[0-9A-F]+$", DIGITS + "ABCDEF"),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[0-9a-z]+$", DIGITS + LOWER),
    ("^[0-9A-Z]+$", DIGITS + UPPER),
    ("^[0-9A-Za-z]+$", UPPER + LOWER + DIGITS),
    ("^[0-9A-Za-z+/]+$", UPPER + LOWER + DIGITS + "+/"),
    ("", UPPER + LOWER + DIGITS + "-_+/"),
)
STEPS = 4  # evidence against randomness is counted in steps of 1/4 bit
MOST_STEPS = 400


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern without empty matches: array of start, end (characters from 0) and token."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,token:string>>").alias("found"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["token"])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(F.struct(begin.alias("start"), end.alias("end"), pair["token"].alias("token")))).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, token: F.struct(gap.alias("gap"), token.alias("token")))
    return F.aggregate(pairs, start, step, lambda done: done["found"])


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution; a logistic form that is right to 0.0002 and keeps far tails small."""
    z = F.least(F.greatest(z, F.lit(-8.0)), F.lit(20.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def evidence(token: Column, alphabet: Column) -> Column:
    """Steps of evidence that a token isn't drawn evenly from the alphabet, from 0 to `MOST_STEPS`.

    The p-value is three times the least one of the three tests.
    """
    m, n = F.length(alphabet).cast("double"), F.length(token).cast("double")
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda s, x: s + x)
    counts = F.transform(F.split(alphabet, ""), lambda c: (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"))
    uneven = (total(F.transform(counts, lambda c: c * c)) * m / n - n - (m - 1)) / F.sqrt(2 * (m - 1) * (n - 1) / n)
    half = F.floor(m / 2).cast("int")
    sides = F.call_function("translate", token, alphabet, F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), F.length(alphabet) - half)))
    high = F.length(F.replace(sides, F.lit("0"), F.lit(""))).cast("double")
    turns = (2 * n - F.length(F.replace(sides, F.lit("01"), F.lit(""))) - F.length(F.replace(sides, F.lit("10"), F.lit("")))) / 2
    mean = 2 * high * (n - high) / n
    runs = F.abs(turns - mean) / F.sqrt(F.greatest(mean * (mean - 1) / (n - 1), F.lit(0.25)))
    values = F.transform(F.split(token, ""), lambda c: F.instr(alphabet, c) - (m + 1) / 2)
    neighbours = F.zip_with(values, F.slice(values, F.lit(2), F.length(token) - 1), lambda a, b: a * F.coalesce(b, F.lit(0.0)))
    serial = F.abs(total(neighbours)) / ((m * m - 1) / 12 * F.sqrt(n - 1))
    p = 3 * F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(serial))
    return F.least(F.greatest(F.floor(-F.log2(p) * STEPS), F.lit(0)), F.lit(MOST_STEPS)).cast("int")


def alphabet_of(token: Column) -> Column:
    """The alphabet of the token's inferred encoding."""
    *others, (_, widest) = ALPHABETS
    found = F.lit(widest)
    for form, alphabet in reversed(others):
        found = F.when(token.rlike(form), alphabet).otherwise(found)
    return found


def length_class(token: Column) -> Column:
    """Tokens of one class differ in length by less than a factor of two."""
    return F.floor(F.log2(F.length(token))).cast("int")


def _candidates(text: Column) -> Column:
    """Tokens that may be random: start, end, evidence and length class."""
    tokens = F.transform(_found(text, TOKEN), lambda t: F.struct(t["start"], t["end"], t["token"], alphabet_of(t["token"]).alias("alphabet")))
    return F.transform(tokens, lambda t: F.struct(t["start"], t["end"], evidence(t["token"], t["alphabet"]).alias("evidence"), length_class(t["token"]).alias("class")))


def _found(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), matches(text, pattern)).otherwise(F.array().cast("array<struct<start:int,end:int,token:string>>"))


def ordinary_from(documents: DataFrame, text: str = "text", alpha: float = ALPHA) -> dict[int, int]:
    """By length class, the least evidence with which a token is dismissed as ordinary.

    Benjamini-Hochberg over all candidate tokens of all documents. Counts by class and step
    are all that leaves Spark; a class without a limit has no token to dismiss.
    """
    steps = documents.select(F.explode(_candidates(F.col(text))).alias("t")).groupBy("t.class", "t.evidence").count()
    by_class = W.partitionBy("class")
    so_far = F.sum("count").over(by_class.orderBy(F.desc("evidence")))
    share = so_far / F.sum("count").over(by_class)
    ranked = steps.select("class", "evidence", share.alias("share"))
    dismissed = ranked.where(F.pow(F.lit(2.0), -F.col("evidence") / STEPS) <= alpha * F.col("share"))
    return {row[0]: row[1] for row in dismissed.groupBy("class").agg(F.min("evidence")).collect()}


def find_secrets(documents: DataFrame, text: str = "text", alpha: float = ALPHA, to: str = "secrets") -> DataFrame:
    """Adds the array `to` to each row: spans (start, kind as position in `KINDS`, end) in text order, in characters, end exclusive.

    A column that already has that name is replaced; null texts count as empty. `random` spans that
    touch a span of another kind are left out, others may overlap.
    """
    limits = ordinary_from(documents, text, alpha)
    limit = F.lit(MOST_STEPS + 1)
    limit_of = lambda c: F.coalesce(*(F.when(c == k, v) for k, v in limits.items()), limit)
    body = F.coalesce(F.col(text), F.lit(""))
    as_span = lambda kind: lambda t: F.struct(t["start"].alias("start"), F.lit(kind).alias("kind"), t["end"].alias("end"))
    assigned = F.filter(_found(body, ASSIGN), lambda t: F.length(F.regexp_extract(t["token"], ASSIGN, 2)) >= 8)
    access = F.filter(_found(body, ACCESS), lambda t: F.length(t["token"]) >= 16)
    fixed = F.concat(*(F.transform(found, as_span(kind)) for kind, found in enumerate((assigned, access, _found(body, HEX)))))
    found = documents.drop(to).withColumn(to, F.struct(fixed.alias("fixed"), _candidates(body).alias("tokens")))
    apart = lambda t: ~F.exists(f"{to}.fixed", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"]))
    drawn = F.filter(f"{to}.tokens", lambda t: (t["evidence"] < limit_of(t["class"])) & apart(t))
    return found.withColumn(to, F.array_sort(F.concat(f"{to}.fixed", F.transform(drawn, as_span(3)))))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of overlapping spans replaced by the mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))

    def step(done: Column, span: Column) -> Column:
        apart = (span["start"] >= done["at"]) | (F.size(done["kept"]) == 0)
        kept = F.concat(done["kept"], F.array(F.substring(text, done["at"] + 1, span["start"] - done["at"])))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(apart, kept).otherwise(done["kept"]).alias("kept"))

    end = lambda done: F.array_join(F.concat(done["kept"], F.array(F.substring(text, done["at"] + 1, F.length(text)))), mark)
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, end)).otherwise(text)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
