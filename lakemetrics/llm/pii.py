"""Personal data in texts: checked formats, and other candidates judged by boosted trees.

Four formats are certain once their numbers check out: e-mail and IP addresses, payment
cards and international phone numbers.  For the rest, wide patterns propose every span
that might be private: long codes, numbers with separators, disguised addresses.
A row of numbers proposes each number and its joins with the next ones, so candidates may
overlap.  Gradient-boosted trees score them all by their format and the words in front of
them; where accepted ones overlap, the best score wins.
A candidate counts from a threshold on, set per kind on held-out examples so that at
least ``precision`` of what passes is private.

The trees learn from examples that are written from the templates below.  A trained
model becomes a plain column expression, so texts never leave the JVM."""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import filled, let, matches, running

#: Possessive forms of the plain patterns, which find the same matches in linear time.
CERTAIN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
POSSIBLE = {
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{16,}+",
    # One number without spaces, and what separates it from the next.
    "number": r"(?<![A-Za-z0-9])(?<![0-9][().-])\(?[0-9][0-9().-]*+(?!(?<=[0-9])[A-Za-z])[\x20).-]*+",
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
}
#: A cheap test that any text with a match passes.
HINTS = {
    "email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]",
    "secret": "[0-9]", "number": "[0-9]", "address": r"[\[(]at[\])]",
}

#: Most numbers in one candidate, and its fewest and most characters.
JOINED, SHORTEST, LONGEST = 8, 9, 42

#: Characters in front of a span that count as its context.
CONTEXT = 24
CHUNK = 1024

#: Made-up examples: kind, private or not, context, span.  # is a digit, ~ a digit or a-f, ^ a letter or digit, * a small letter.
TEMPLATES = [
    *[("secret", 1, c, s) for c in ('token = "', "key: ", "password=", "of the ", "") for s in ("~" * 40, "~" * 32, "^" * 24, "^" * 20 + "==", "~" * 8 + "-~~~~-~~~~-~~~~-" + "~" * 12)],
    *[("secret", 0, c, s) for c in ("see ", "the file ", "of the ", "") for s in ("****-##-*******-****", "*****_####_*****_*******", "####-##-##-********", "********/******/####/##", "***********************##", "------------####")],
    *[("secret", 0, c, s) for c in ("order ", "isbn ", "the ") for s in ("#" * 16, "#" * 20, "####-####-####-##")],
    *[("number", 1, c, s) for c in ("call ", "phone: ", "tel. ", "of the ", "") for s in ("(###) ###-####", "###-###-####", "### ### ####", "0# ## ## ## ##", "0### #######")],
    *[("number", 1, c, s) for c in ("ssn ", "born here, ", "") for s in ("###-##-####",)],
    *[("number", 0, c, s) for c in ("on ", "isbn ", "order ", "version ", "sum of ", "of the ", "") for s in ("20##-##-## ##.##", "978-#-##-######-#", "#" * 16, "##.#.##.####", "#.###.###.###", "#.##########", "19## - 20## - 20##", "### ### ### ###", "## ## ## ## ## ## ## ##")],
    # Parts of dates, years and columns of numbers, which are proposed on their own too.
    *[("number", 0, c, s) for c in ("on ", "order ", "sum of ", "of the ", "call ", "") for s in ("20##-##-##", "19## 20##", "20## - 20##", "## ## ## ##", "### ### ###", "#### ####", "#### #### ####", "4# ## ## ## ##", "7# ## ## ## ## ##")],
    *[("address", 1, c, s) for c in ("write to ", "of the ", "") for s in ("****.****(at)*****.com", "**(at)****.org", "*****## [at] ****** [dot] org", "***(at)*****(dot)net")],
    *[("address", 0, c, s) for c in ("sold ", "") for s in ("## (at) #.##", "### [at] ##.##")],
]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a text of digits has a valid check digit."""
    def value(d: Column, i: Column) -> Column:
        d = d.cast("int")
        return F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda x: F.length(F.ltrim(x, F.lit("0"))).between(0, 3) & (F.coalesce(x.try_cast("int"), F.lit(0)) <= 255))
    n = F.length(_digits(found))
    if kind == "card":
        return n.between(16, 19) & passes_luhn(_digits(found))
    return n.between(8, 15) if kind == "phone" else F.lit(True)


def certain(text: Column, kind: str) -> Column:
    """Matches of one of the four formats whose numbers check out."""
    found = F.filter(matches(text, CERTAIN[kind]), lambda m: _valid(kind, m.found))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast("array<struct<start:long,end:long,found:string>>"))


def features(context: Column, span: Column) -> list[Column]:
    """Numbers that describe a candidate: its format, then its context."""
    count = lambda pattern: F.regexp_count(span, F.lit(pattern)).cast("double")
    length = F.length(span).cast("double")
    before = F.lower(context)
    return [
        length,
        count("[0-9]"),
        count("[0-9]") / length,
        count("[A-Z]"),
        count(r"[\x20()-]"),
        count(r"\."),
        count("[0-9][A-Za-z]|[A-Za-z][0-9]"),
        count("[A-Za-z]{5}"),
        count("[0-9]{5}"),
        F.length(F.regexp_extract(span, r"[0-9]+$", 0)).cast("double"),
        count("^[0(]"),
        before.rlike("token|key|secret|passw|phone|call|tel|ssn|mail|write").cast("double"),
        before.rlike("isbn|order|version|commit|invoice|page|sum|sold|file").cast("double"),
    ]


def examples(spark: SparkSession, each: int = 24) -> DataFrame:
    """Labelled candidates written from the templates, ``each`` of them: id, kind, label,
    context and span."""
    rows = spark.createDataFrame(TEMPLATES, "kind string, label int, context string, template string").coalesce(1)
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(each))).alias("id"))

    def written(c: Column, i: Column) -> Column:
        draw = lambda letters: F.substr(F.lit(letters), (F.pmod(F.xxhash64("template", "context", "id", i), F.lit(len(letters))) + 1).cast("int"), F.lit(1))
        small = "abcdefghijklmnopqrstuvwxyz"
        return (
            F.when(c == "#", draw("0123456789")).when(c == "~", draw("0123456789abcdef"))
            .when(c == "^", draw("0123456789" + small + small.upper())).when(c == "*", draw(small)).otherwise(c)
        )

    return rows.withColumn("span", F.array_join(F.transform(F.split("template", ""), written), "")).drop("template")


def _as_column(lines: list[str], values: Column) -> Column:
    """The next tree of a model's printed form as nested conditions."""
    line = lines.pop(0)
    if line.startswith("Predict"):
        return F.lit(float(line.split(": ")[1]))
    feature, cut = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _as_column(lines, values)
    lines.pop(0)
    return F.when(F.get(values, F.lit(int(feature))) <= float(cut), low).otherwise(_as_column(lines, values))


def joins(numbers: Column) -> Column:
    """Each number and its joins with those right behind it, of a fitting length."""
    def from_here(m: Column, i: Column) -> Column:
        def joined(k: Column) -> Column:
            parts = F.slice(numbers, i + 1, k)
            found = F.rtrim(F.array_join(F.transform(parts, lambda p: p.found), ""), F.lit(" ().-"))
            # Numbers follow each other directly if their lengths fill the whole stretch.
            whole = F.get(numbers, i + k - 1).end - m.start == F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n + p.end - p.start)
            return F.struct(m.start.alias("start"), whole.alias("whole"), found.alias("found"))

        last = F.least(F.lit(JOINED), F.size(numbers) - i)
        fits = lambda c: c.whole & F.length(c.found).between(SHORTEST, LONGEST)
        return F.filter(F.transform(F.sequence(F.lit(1), last), joined), fits)

    every = F.flatten(F.transform(numbers, from_here))
    return F.transform(every, lambda c: F.struct(c.start.alias("start"), (c.start + F.length(c.found)).alias("end"), c.found.alias("found")))


def best_apart(candidates: Column) -> Column:
    """Of (score, start, end, kind), those that overlap no better one; longer ones first
    among equal scores."""
    ordered = F.sort_array(F.transform(candidates, lambda c: F.struct((-c.score).alias("worse"), (c.start - c.end).alias("shorter"), c.start.alias("start"), c.end.alias("end"), c.kind.alias("kind"))))
    none = F.array().cast("array<struct<worse:double,shorter:long,start:long,end:long,kind:string>>")
    overlaps = lambda c, taken: F.exists(taken, lambda t: (c.start < t.end) & (t.start < c.end))
    return F.aggregate(ordered, none, lambda taken, c: F.when(overlaps(c, taken), taken).otherwise(F.array_append(taken, c)))


def clusters(spans: Column) -> Column:
    """Spans in order of their start, cut wherever one starts after all before it have ended.
    Only spans of one cluster can overlap."""
    def cut(ends: Column) -> Column:
        places = F.filter(
            F.transform(spans, lambda s, i: F.when(s.start >= F.coalesce(F.get(ends, i - 1), F.lit(0)), i)), lambda i: i.isNotNull()
        )
        size = lambda firsts, k: F.coalesce(F.get(firsts, k + 1), F.size(spans)) - F.get(firsts, k)
        return let(places, lambda firsts: F.transform(firsts, lambda f, k: F.slice(spans, f + 1, size(firsts, k))))

    return let(running(F.transform(spans, lambda s: s.end), F.greatest), cut)


class CandidateModel:
    """Boosted trees with a threshold for each kind of candidate."""

    def __init__(self, spark: SparkSession, trees: int = 12, precision: float = 0.99):
        cols = [f"f{i}" for i in range(len(features(F.lit(""), F.lit(""))))]
        labelled = examples(spark).select("id", "kind", "label", *[f.alias(c) for c, f in zip(cols, features(F.col("context"), F.col("span")))])
        learn = VectorAssembler(inputCols=cols, outputCol="features").transform(labelled.where("id % 3 > 0"))
        model = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=4, seed=1, stepSize=0.3).fit(learn)
        lines = [x.strip() for x in model.toDebugString.splitlines()[1:]]
        self.trees = []
        for weight in model.treeWeights:
            lines.pop(0)
            start = len(lines)
            rest = list(lines)
            _as_column(rest, F.array(F.lit(0.0)))
            self.trees.append((weight, lines[: start - len(rest)]))
            lines = rest
        held = labelled.where("id % 3 = 0").select("kind", "label", self.score(F.array(*cols)).alias("score")).collect()
        #: Kind -> score from which on a candidate counts (none: no candidate does).
        self.thresholds = {}
        for kind in POSSIBLE:
            scored = sorted(((r.score, r.label) for r in held if r.kind == kind), reverse=True)
            private = 0
            for n, (score, label) in enumerate(scored, 1):
                private += label
                last = n == len(scored) or scored[n][0] < score
                if last and private >= precision * n:
                    self.thresholds[kind] = score

    def score(self, values: Column) -> Column:
        total = F.lit(0.0)
        for weight, lines in self.trees:
            total = total + weight * _as_column(list(lines), values)
        return total

    def accepted(self, text: Column, kind: str) -> Column:
        """Candidates of one kind that count, as (kind, start, end, score); some may overlap."""
        none = F.array().cast("array<struct<kind:string,start:long,end:long,score:double>>")
        if kind not in self.thresholds:
            return none

        def scored(m: Column, chunks: Column) -> Column:
            first = F.greatest(m.start - CONTEXT, F.lit(0))
            chunk = F.floor(first / CHUNK).cast("int")
            near = F.concat(F.get(chunks, chunk), F.coalesce(F.get(chunks, chunk + 1), F.lit("")))
            context = F.substr(near, (first % CHUNK + 1).cast("int"), (m.start - first).cast("int"))
            score = let(F.array(*features(context, m.found)), self.score)
            return F.struct(F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end"), score.alias("score"))

        found = matches(text, POSSIBLE[kind])
        found = let(found, joins) if kind == "number" else found
        # A place far into a text is slow to reach, so contexts come from short chunks.
        chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
        candidates = let(chunks, lambda cs: F.transform(found, lambda m: scored(m, cs)))
        counts = F.filter(candidates, lambda c: c.score >= self.thresholds[kind] - 1e-9)
        return F.when(text.rlike(HINTS[kind]), counts).otherwise(none)


def find_private(docs: DataFrame, model: CandidateModel, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per input row: the identifier, and spans: an array of (kind, start, end) by
    kind in the order of CERTAIN and POSSIBLE, then start; code points, end exclusive.

    Added spans never overlap each other or those of the four certain formats.  Null and empty texts have
    no spans."""
    text = filled(F.col(text_col))
    label = lambda found, kind: F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m.start.alias("start"), m.end.alias("end")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    sure = F.concat(*[label(certain(F.col("text"), k), k) for k in CERTAIN])
    more = F.concat(*[model.accepted(F.col("text"), k) for k in POSSIBLE])

    span = "struct<start:long,end:long,kind:string,score:double>"
    known = F.transform("sure", lambda s: F.struct(s.start, s.end, s.kind, F.lit(None).cast("double")).cast(span))
    proposed = F.transform(more, lambda m: F.struct(m.start, m.end, m.kind, m.score).cast(span))

    def chosen(together: Column) -> Column:
        taken = F.filter(together, lambda s: s.score.isNull())
        free = lambda taken: F.filter(together, lambda m: m.score.isNotNull() & ~F.exists(taken, lambda s: (m.start < s.end) & (s.start < m.end)))
        best = best_apart(let(taken, free))
        return F.sort_array(F.transform(best, lambda c: F.struct(c.start.alias("start"), c.end.alias("end"), c.kind.alias("kind"))))

    by_place = let(F.sort_array(F.concat(known, proposed)), clusters)
    added = lambda best: F.concat(*[label(F.filter(best, lambda c: c.kind == k), k) for k in POSSIBLE])
    rows = rows.select("id", "text", F.when(F.col("text").rlike(r"[0-9@]|[\[(]at[\])]"), sure).alias("sure"))
    some = rows.select("id", F.concat("sure", let(F.flatten(F.transform(by_place, chosen)), added)).alias("spans"))
    return some.select(F.col("id").alias(id_col), F.coalesce("spans", F.array().cast("array<struct<kind:string,start:long,end:long>>")).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets.

    Where spans overlap, the first one is named and all of them go."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))

    def cut(a: Column, s: Column) -> Column:
        kept = F.substr(text, (a.at + 1).cast("int"), F.greatest(s.start - a.at, F.lit(0)).cast("int"))
        piece = F.when(s.start >= a.at, F.concat(kept, F.lit("<"), s.kind, F.lit(">"))).otherwise("")
        return F.struct(F.greatest(a.at, s.end).alias("at"), F.array_append(a.parts, piece).alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(ordered, start, cut, lambda a: F.concat(F.array_join(a.parts, ""), F.substr(text, (a.at + 1).cast("int"))))
