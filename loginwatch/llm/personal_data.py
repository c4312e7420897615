"""Personal data and secrets in texts, found by patterns and by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers have exact
patterns and checks.  Secrets (passwords, tokens, access keys) have none, so
they are learned without labelled data:

1. Every longer token with a digit is a candidate, and whatever is assigned to
   a word such as "password" or "pin".
2. Labelers vote for, against or abstain: the token's shape (regular
   expressions), the word before it (a gazetteer), the signs before it
   (context) and how letters and digits alternate.
3. Expectation-maximisation over the counts of vote patterns estimates how
   reliable each labeler is, and from that the probability of each pattern.
4. These probabilities train a naive Bayes classifier on features of the span,
   which decides.

Texts are read once.  Steps 3 and 4 use tables of counts whose size does not
depend on the corpus.  Everything on the executors is SQL functions.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginwatch.llm.rows import bind, running, text_key
from loginwatch.sources.materialize import Workspace, materialize

# A match starts where its run of characters starts or where the last match ended.  Saying so, and
# never giving characters back, keeps long runs without a match linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

KINDS = ["email", "ip", "card", "phone", "secret"]

# Words that announce a secret, and words that announce a harmless number or code.
SECRET_WORDS = ["password", "passwd", "pwd", "passphrase", "pin", "secret", "token", "key", "apikey", "api_key",
                "access_key", "secret_key", "auth", "bearer", "credential", "credentials"]
# Whatever is assigned to a secret word, or else a longer token with a digit.  The quick look for a sign comes first.
TOKEN = (r"""(?<=[:=]\s?["'`]?)(?<=(?<![A-Za-z])(?i:""" + "|".join(SECRET_WORDS) + r""")["']?\s?[:=]\s?["'`]?)[^\s"'`,;<>()=:]{3,}+"""
         r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+")
HARMLESS_WORDS = ["version", "isbn", "issn", "doi", "page", "section", "chapter", "figure", "table", "commit", "part", "model"]

_FOUND = "array<struct<start:int,end:int,match:string,before:string>>"


def located(text: Column, pattern: str) -> Column:
    """All matches with start and end in code points and the text since the last match."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("pieces"))

    def place(found: Column) -> Column:
        pairs = F.zip_with(found["matches"], F.slice(found["pieces"], 1, F.size(found["matches"])), lambda match, before: F.struct(
            match.alias("match"), before.alias("before"), F.char_length(before).alias("gap"), F.char_length(match).alias("length")))

        def with_starts(own: Column) -> Column:
            ends = running(F.transform(own, lambda p: p["gap"] + p["length"]), F.lit(0), lambda a, b: a + b)
            return F.zip_with(own, F.slice(ends, 1, F.size(own)), lambda p, at: F.struct(
                (at + p["gap"]).alias("start"), (at + p["gap"] + p["length"]).alias("end"), p["match"].alias("match"), p["before"].alias("before")))
        return bind(pairs, with_starts)
    return bind(parts, lambda found: F.when(F.size(found["matches"]) > 0, place(found)).otherwise(F.array().cast(_FOUND)))


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others, both with start and end.

    In the order of their starts, a span is clear if all others that start
    before it have ended, and the next one starts later.
    """
    def marked(of: Column, own: bool) -> Column:
        return F.transform(of, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.lit(own).alias("own"), (s if own else F.lit(None)).alias("span")))

    def clear(rows: Column) -> Column:
        ended = running(F.transform(rows, lambda r: F.when(r["own"], 0).otherwise(r["end"])), F.lit(0), F.greatest)
        far = F.lit(2**31 - 1)
        following = F.reverse(running(F.reverse(F.transform(rows, lambda r: F.when(r["own"], far).otherwise(r["start"]))), far, F.least))
        near = F.arrays_zip(rows.alias("row"), F.slice(ended, 1, F.size(rows)).alias("ended"), F.slice(following, 2, F.size(rows)).alias("following"))
        kept = F.filter(near, lambda n: n["row"]["own"] & (n["ended"] <= n["row"]["start"]) & (n["following"] >= n["row"]["end"]))
        return F.transform(kept, lambda n: n["row"]["span"])
    rows = F.array_sort(F.concat(marked(spans, True), marked(others, False)), lambda a, b: a["start"] - b["start"])
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), bind(rows, clear)).otherwise(spans)


# Exact kinds ----------------------------------------------------------------

def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weigh(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.char_length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(0), F.char_length(digits) - 1), F.lit(0), weigh) % 10 == 0


def _valid_ip(match: Column) -> Column:
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _valid_card(match: Column) -> Column:
    return bind(_digits(match), lambda d: F.when(F.char_length(d).between(13, 19), _luhn(d)).otherwise(False))


def _valid_phone(match: Column) -> Column:
    return F.char_length(_digits(match)).between(9, 15)


def exact_spans(text: Column) -> Column:
    """Spans (kind, start, end) of the kinds with exact patterns, by kind and start."""
    def spans(kind: str, pattern: str, valid=None) -> Column:
        found = located(text, pattern)
        found = F.filter(found, lambda m: valid(m["match"])) if valid else found
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.concat(spans("email", EMAIL), spans("ip", IP, _valid_ip), spans("card", CARD, _valid_card), spans("phone", PHONE, _valid_phone))


# Secrets --------------------------------------------------------------------

def _vote(positive: Column, negative: Column) -> Column:
    return F.when(positive, 1).when(negative, -1).otherwise(0)


def _candidate(found: Column) -> Column:
    """Position, votes and features of one candidate token."""
    def describe(m: Column) -> Column:
        token, near = m["token"], m["near"]
        word = F.lower(F.regexp_extract(near, r"([A-Za-z_]+)[^A-Za-z0-9]*$", 1))
        changes = F.size(F.regexp_extract_all(token, F.lit("(?<![A-Za-z])[A-Za-z]++[0-9]+"), F.lit(0)))
        letters, digits = token.rlike("[A-Za-z]"), token.rlike("^[0-9+/_-]+$")
        assigned, prose = near.rlike("[=:]\\s*[\"'`]?$"), near.rlike(r"(^|[A-Za-z,.;]\s+)$")
        votes = F.array(
            _vote(token.rlike("^(?:AKIA|ASIA)[A-Z0-9]{16}$|^(?=.*[a-f])(?=.*[0-9])[0-9a-f]{16,}$|^gh[a-z]_|^sk-"), digits | (F.char_length(token) < 12)),
            _vote(word.isin(SECRET_WORDS), word.isin(HARMLESS_WORDS)),
            _vote(assigned, prose & ~letters),
            _vote(changes >= 3, changes <= 1))
        case = F.concat(*[F.when(token.rlike(c), n).otherwise("") for c, n in (("[A-Z]", "A"), ("[a-z]", "a"), ("[0-9]", "9"), ("[+/_-]", "+"))])
        features = F.array(
            F.concat(F.lit("length "), F.least(F.floor(F.log2(F.char_length(token).cast("double"))), F.lit(7)).cast("string")),
            F.concat(F.lit("characters "), case),
            F.concat(F.lit("changes "), F.least(changes, F.lit(5)).cast("string")),
            F.concat(F.lit("assigned "), assigned.cast("string")),
            F.concat(F.lit("announced "), word.isin(SECRET_WORDS).cast("string")))
        return F.struct(m["start"].alias("start"), m["end"].alias("end"), votes.alias("votes"), features.alias("features"))
    return bind(F.struct(found["start"], found["end"], found["match"].alias("token"), F.right(found["before"], F.lit(40)).alias("near")), describe)


def vote_probabilities(counts: dict[tuple[int, ...], int], steps: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with these votes is a secret, by expectation-maximisation.

    Each labeler has its own chances of every vote for secrets and for other
    tokens.  The first guess is the sum of the votes.
    """
    chance = {votes: 1 / (1 + math.exp(-2 * sum(votes))) for votes in counts}
    total = sum(counts.values())
    for _ in range(steps):
        share = (1 + sum(n * chance[v] for v, n in counts.items())) / (2 + total)
        odds = dict.fromkeys(counts, math.log(share / (1 - share)))
        for j in range(len(next(iter(counts), ()))):
            seen = {vote: [1.0, 1.0] for vote in (-1, 0, 1)}
            for votes, n in counts.items():
                seen[votes[j]][1] += n * chance[votes]
                seen[votes[j]][0] += n * (1 - chance[votes])
            others, secrets = (sum(s[k] for s in seen.values()) for k in (0, 1))
            for votes in counts:
                odds[votes] += math.log(seen[votes[j]][1] / secrets) - math.log(seen[votes[j]][0] / others)
        chance = {votes: 1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for votes, o in odds.items()}
    return chance


def train_classifier(candidates: DataFrame) -> tuple[float, dict[str, float]]:
    """Naive Bayes weights (start, by feature) from the votes on all candidates."""
    counts = candidates.groupBy("votes", "features").count().collect()
    by_votes: dict[tuple[int, ...], int] = defaultdict(int)
    for r in counts:
        by_votes[tuple(r.votes)] += r["count"]
    chance = vote_probabilities(by_votes)
    sums = defaultdict(lambda: [1.0, 1.0])
    total = [1.0, 1.0]
    for r in counts:
        p = chance[tuple(r.votes)]
        for k, part in enumerate(((1 - p) * r["count"], p * r["count"])):
            total[k] += part
            for feature in r.features:
                sums[feature][k] += part
    start = math.log(total[1] / total[0])
    return start, {f: math.log(s[1] / total[1]) - math.log(s[0] / total[0]) for f, s in sums.items()}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document row: doc_id, text_key and ``spans``, an array of (kind, start, end).

    Positions count code points, the end is exclusive, and spans come by kind
    (as in ``KINDS``) and start.  A secret never overlaps a span of another
    kind.  A null text has no spans, repeated rows are each returned, null ids
    are kept, and other columns are ignored.
    """
    with Workspace(docs.sparkSession, "personal-data") as work:
        text = F.coalesce("text", F.lit(""))
        read = work.write(docs.select("doc_id", text_key(F.col("text")).alias("text_key"), exact_spans(text).alias("exact"),
                                      F.transform(located(text, TOKEN), _candidate).alias("candidates")))
        read = read.withColumn("candidates", outside(F.col("candidates"), F.col("exact")))
        start, weights = train_classifier(read.select(F.inline("candidates")))
        known = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")

        def secret(c: Column) -> Column:
            return F.aggregate(c["features"], F.lit(start), lambda s, f: s + F.coalesce(known[f], F.lit(0.0))) > 0
        secrets = F.transform(F.filter("candidates", secret), lambda c: F.struct(
            F.lit("secret").alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
        return materialize(read.select("doc_id", "text_key", F.concat("exact", secrets).alias("spans")))
