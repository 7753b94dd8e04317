"""Find secrets in texts by pattern and by tests of randomness, with SQL functions alone.

Three patterns find assigned credentials, access keys and hexadecimal digests. Beyond them,
any long run of key characters is a candidate. Its encoding is inferred from its characters,
and it must look random there: its character counts must fit a uniform alphabet (chi-squared,
and the share of digits), its characters must cross the alphabet's middle as often as chance has it (runs), and
neighbours must not go together (serial correlation). Written words fail such tests, but short
ones may pass by luck. So each candidate is also weighed against written words, names and paths:
how much likelier are its letter pairs, digits and changes of case in a random string? Words reach
a ratio of r at most once in r times, and the accepted ones of each length class keep the expected
share of false discoveries below a limit, over all texts (Benjamini and Hochberg's procedure).
"""

from __future__ import annotations

from math import log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import run_dir

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
CANDIDATE = r"[A-Za-z0-9+/_-]{%d,}+"
LEAST_RANDOM = 20
"""Characters of the shortest string that is tested for randomness; shorter ones say too little."""

FALSE_DISCOVERIES = 0.01
"""Largest expected share of written words among the random strings reported."""
MAX_Z = 3.3
"""A test rejects randomness beyond this many standard deviations (about 1 in 1000)."""

KINDS = "array('assign', 'access', 'hex', 'random')"
ALPHABETS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9A-F]+$": "0123456789ABCDEF",
    r"^[A-Z2-7]+$": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    r"^[a-z0-9]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    r"^[A-Za-z0-9]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    r"^[A-Za-z0-9+/]+$": "+/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    r"^": "-_0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}
"""Pattern and alphabet of each encoding, the narrowest first."""

KEY_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
LETTER_PAIRS = """
    55548756575353669343667767 38682998379398579457399959 39693993365599299573589976 39852899288686399667488978
    57446667575453867234768587 59984588189579298475499979 49682755396684579546399979 29971999377677489584679989
    55454558675353468444759886 29962889497595399947478997 28883998494596399544478989 38852778387377479854478967
    25982989399657449847598988 48533738487775469843458967 76546758686532649344465987 39682887599389359364499967
    98969999999999999999099999 37652858376646379644578967 49583756386577449842488967 38772793398887469354587867
    55564658575433659343778885 29891999399896499778799989 29883994296795389569796947 49594758399948739981899689
    36475676565554349453785978 36762959397744489786595934
""".split()
"""Bits of surprise at each letter (a to z) after each letter, counted in program messages of 14 languages."""
KIND_CHANGES = {
    "lower": {"lower": 0.85, "upper": 0.03, "digit": 0.02, "sign": 0.10},
    "upper": {"lower": 0.35, "upper": 0.52, "digit": 0.05, "sign": 0.08},
    "digit": {"lower": 0.15, "upper": 0.10, "digit": 0.65, "sign": 0.10},
    "sign": {"lower": 0.65, "upper": 0.15, "digit": 0.15, "sign": 0.05},
}
"""How often each kind of character follows another in words, names and paths, rounded."""


def _surprise(before: str, after: str) -> float:
    """Bits of surprise at a character after another in what people write."""
    one, two = ("lower" if c.islower() else "upper" if c.isupper() else "digit" if c.isdigit() else "sign" for c in (before, after))
    if before.isalpha() and after.isalpha():
        letter = float(LETTER_PAIRS[ord(before.lower()) - ord("a")][ord(after.lower()) - ord("a")])
    else:
        letter = log2({"lower": 26, "upper": 26, "digit": 10, "sign": 4}[two])
    return letter - log2(KIND_CHANGES[one][two])


SURPRISES = ",".join(f"{_surprise(a, b):.2f}" for a in KEY_CHARACTERS for b in KEY_CHARACTERS)

# The places of matches, from the matches and the text between them. Adding to an array copies it, so
# matches are taken in runs of 64, which keeps the arrays short.
_PLACES = """flatten(aggregate(
    sequence(1, size({name}), 64),
    struct(0 as at, cast(array() as array<array<struct<start:int,`end`:int,found:string>>>) as runs),
    (before, first) -> aggregate(
        sequence(first, least(first + 63, size({name}))),
        struct(before.at as at, cast(array() as array<struct<start:int,`end`:int,found:string>>) as spans),
        (done, i) -> struct(
            done.at + char_length({name}_between[i - 1]) + char_length({name}[i - 1]) as at,
            concat(done.spans, array(struct(
                done.at + char_length({name}_between[i - 1]) as start,
                done.at + char_length({name}_between[i - 1]) + char_length({name}[i - 1]) as `end`,
                {name}[i - 1] as found))) as spans),
        done -> struct(done.at as at, concat(before.runs, array(done.spans)) as runs))
).runs)"""


def _matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add a column of ``start``, ``end`` and ``found`` for each pattern's matches, leftmost first."""
    found = docs.withColumns({name: F.regexp_extract_all("text", F.lit(p), 0) for name, p in patterns.items()})
    between = {f"{name}_between": F.when(F.size(name) > 0, F.split("text", p, -1)) for name, p in patterns.items()}
    found = found.withColumns(between)
    none = "cast(array() as array<struct<start:int,`end`:int,found:string>>)"
    places = [F.expr(f"if(size({name}) > 0, {_PLACES.format(name=name)}, {none})").alias(name) for name in patterns]
    return found.select("doc_id", *places)


def _tested() -> str:
    """SQL for a candidate's tests: its length class, whether it looks random, and its evidence.

    Evidence is ten times the log10 of how much likelier the string is as a random one.
    """
    alphabet = "case " + " ".join(f"when found rlike '{p}' then '{a}'" for p, a in ALPHABETS.items()) + " end"
    return f"""transform(transform(transform(candidates, c -> named_struct(
        'start', c.start, 'end', c.`end`, 'found', c.found, 'n', double(char_length(c.found)), 'alphabet', {alphabet.replace("found", "c.found")}
    )), c -> named_struct(
        'start', c.start, 'end', c.`end`, 'n', c.n, 'a', double(char_length(c.alphabet)),
        'chi2', char_length(c.alphabet) / c.n * aggregate(split(c.alphabet, ''), 0D, (s, x) ->
            s + if(x = '', 0D, power(c.n - char_length(replace(c.found, x, '')), 2))) - c.n,
        'others', char_length(translate(c.found, '0123456789', '')),
        'places', transform(filter(split(c.found, ''), x -> x != ''), x -> double(instr(c.alphabet, x)) - (char_length(c.alphabet) + 1) / 2),
        'keys', transform(filter(split(c.found, ''), x -> x != ''), x -> instr('{KEY_CHARACTERS}', x) - 1)
    )), c -> named_struct(
        'start', c.start, 'end', c.`end`, 'size', least(int(log2(c.n) * 2), 24),
        'random',
            (c.chi2 - (c.a - 1)) / sqrt(2 * (c.a - 1)) < {MAX_Z}
            and abs(c.others - c.n * (1 - if(c.a = 32, 6, 10) / c.a)) < {MAX_Z} * sqrt(c.n * if(c.a = 32, 6, 10) / c.a * (1 - if(c.a = 32, 6, 10) / c.a))
            and abs(aggregate(sequence(1, int(c.n) - 1), 0D, (s, i) -> s + if((c.places[i] > 0) != (c.places[i - 1] > 0), 1, 0)) - (c.n - 1) / 2)
                < {MAX_Z} * sqrt(c.n - 1) / 2
            and abs(aggregate(sequence(1, int(c.n) - 1), 0D, (s, i) -> s + c.places[i] * c.places[i - 1]))
                < {MAX_Z} * sqrt(c.n - 1) * (c.a * c.a - 1) / 12,
        'evidence', int(floor(10 * log10(2D) * aggregate(sequence(1, int(c.n) - 1), 0D, (s, i) ->
            s + cast(split('{SURPRISES}', ',') as array<double>)[c.keys[i - 1] * {len(KEY_CHARACTERS)} + c.keys[i]] - log2(c.a))))
    ))"""


def find_secrets(docs: DataFrame, least_random: int = LEAST_RANDOM) -> DataFrame:
    """All secrets of each whole text; strings without a pattern count from ``least_random`` characters.

    Returns ``doc_id`` and ``spans``, an array of ``start``, ``kind`` (0 assign, 1 access, 2 hex,
    3 random) and ``end`` in start order; positions count characters and ends are exclusive. A
    random span inside a pattern's span isn't repeated. A null or empty text has no spans.
    Repeated rows stay; columns other than ``doc_id`` and ``text`` are ignored.

    Texts are read once: spans and test results are written and read back, because the limit
    on false discoveries needs the evidence of all candidates. That is counted in classes of
    length and strength, whose number is fixed.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("cast(doc_id as long) as doc_id", "coalesce(text, '') as text")
    found = _matches(docs, {"assign": ASSIGN, "access": ACCESS, "hex": HEX, "candidates": CANDIDATE % least_random})
    assigned = F.filter("assign", lambda m: F.char_length(F.regexp_extract(m["found"], ASSIGN, 2)) >= 12)
    found = found.withColumn("assign", assigned)
    known = F.expr("concat(" + ", ".join(
        f"transform({name}, m -> struct(m.start as start, {kind} as kind, m.`end` as `end`))" for kind, name in enumerate(("assign", "access", "hex"))
    ) + ")")
    tested = found.select("doc_id", F.array_sort(known).alias("known"), F.expr(_tested()).alias("tested"))
    path = run_dir(spark, "secret-spans")
    tested.write.parquet(path)
    staged = spark.read.parquet(path)

    strength = staged.select(F.inline("tested")).groupBy("size", F.expr("if(random, least(evidence, 400), -1)").alias("evidence")).count()
    stronger = Window.partitionBy("size").orderBy(F.desc("evidence"))
    share = F.sum("count").over(Window.partitionBy("size"))
    passing = F.pow(F.lit(10.0), -F.col("evidence") / 10) <= FALSE_DISCOVERIES * F.sum("count").over(stronger) / share
    limits = strength.withColumn("passes", passing & (F.col("evidence") > 0)).where("passes").groupBy("size").agg(F.min("evidence").alias("least"))
    limits = limits.agg(F.map_from_entries(F.collect_list(F.struct("size", "least"))).alias("limits"))
    # Digests and access keys can only be equal to a random string; an assignment can hold one. Spans are
    # compared as numbers, which array_except looks up by hash.
    random = F.expr("""filter(transform(array_except(
        transform(filter(tested, t -> t.random and t.evidence >= coalesce(limits[t.size], 1000000)), t -> shiftleft(bigint(t.start), 32) + t.`end`),
        transform(known, k -> shiftleft(bigint(k.start), 32) + k.`end`)
    ), t -> struct(int(shiftright(t, 32)) as start, 3 as kind, int(t & 4294967295) as `end`)),
        t -> not exists(assigned, k -> k.start <= t.start and t.`end` <= k.`end`))""")
    staged = staged.withColumn("assigned", F.expr("filter(known, k -> k.kind = 0)"))
    return staged.join(F.broadcast(limits)).select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def spans_text(spans: str) -> str:
    """SQL that writes spans as ``kind:start:end``, joined by commas."""
    return f"array_join(transform({spans}, s -> concat_ws(':', {KINDS}[s.kind], s.start, s.`end`)), ',')"


def redact(docs: DataFrame, spans: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every span of ``find_secrets`` in the texts; overlapping spans become one mark."""
    # Finding a place in a text counts its characters from the start, so each run of spans has its own part of the text.
    kept = """aggregate(
        sequence(1, size(_spans), 64), struct(0 as at, cast(array() as array<string>) as runs),
        (before, first) -> aggregate(
            slice(_spans, first, 64),
            struct(before.at as at, cast(array() as array<string>) as parts,
                before.at as base, substring(text, before.at + 1, _spans[least(first + 63, size(_spans)) - 1].start - before.at) as part),
            (done, s) -> struct(
                greatest(done.at, s.`end`) as at,
                if(s.`end` <= done.at, done.parts, concat(done.parts, array(
                    if(s.start < done.at, '', concat(substring(done.part, done.at - done.base + 1, s.start - done.at), '{mark}'))))) as parts,
                done.base as base, done.part as part),
            done -> struct(done.at as at, concat(before.runs, array(array_join(done.parts, ''))) as runs)),
        done -> concat(array_join(done.runs, ''), substring(text, done.at + 1)))""".format(mark=mark.replace("'", "\\'"))
    found = spans.where("size(spans) > 0").dropDuplicates(["doc_id"]).select("doc_id", F.col("spans").alias("_spans"))
    joined = docs.join(found, "doc_id", "left")
    text = F.when(F.col("_spans").isNotNull(), F.expr(kept)).otherwise(F.col("text"))
    return joined.select(*[text.alias("text") if c == "text" else F.col(c) for c in docs.columns])
