"""URL filtering by rules and by two character language models.

Rules settle the URLs they fit. URLs that rules accept and reject also train two
smoothed variable-order Markov models over characters, and a URL that no rule fits
is judged by which model explains it better, per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lextally.llm.staging import stored
from lextally.llm.text import blocks, mix, utf8
from lextally.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

#: Host and path prefix, with what happens to URLs under them.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ORDERS = 6  # contexts of 0 to 5 characters
_CELLS = 1 << 17
_TRUST = 2.0  # how many sightings of a context weigh as much as the shorter one
_STEP = 2.0**-14  # scores closer than this are alike when the border is sought
_RANGE_URLS = 1_000_000


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both are empty if the
    URL is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), _UPPER, _LOWER)
    return host, F.regexp_extract(text, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path
    starts the URL's path; else null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        same = (host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))
        fits.append(F.when(same & F.startswith(path, F.lit(slash + rule_path)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _cells(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """For every character: the index of its URL and, for each order, the table
    cells of its context and of the context with the character."""
    lengths = np.diff(offsets)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(data)) - offsets[:-1][owner]
    char = data.astype(np.uint64) + np.uint64(1)
    context, contexts, symbols = np.zeros(len(data), np.uint64), [], []
    for order in range(_ORDERS):
        if order:
            earlier = np.zeros(len(data), np.uint64)
            earlier[order:] = char[:-order]
            context = context * np.uint64(257) + np.where(place >= order, earlier, np.uint64(0))
        contexts.append((mix(context, order) % np.uint64(_CELLS)).astype(np.int64))
        symbols.append((mix(context * np.uint64(257) + char, order + 64) % np.uint64(_CELLS)).astype(np.int64))
    return owner, contexts, symbols


class CharacterModel:
    """Counts of contexts and their next characters, for each order of context."""

    def __init__(self, contexts: np.ndarray, symbols: np.ndarray):
        self.contexts, self.symbols = contexts.astype(np.float32), symbols.astype(np.float32)

    def log_likelihood(self, contexts: list[np.ndarray], symbols: list[np.ndarray]) -> np.ndarray:
        """Of each character: every order's estimate is smoothed by the shorter one's."""
        chance = np.full(len(contexts[0]), 1 / 256)
        for order, (context, symbol) in enumerate(zip(contexts, symbols)):
            seen = self.contexts[order][context]
            chance = (self.symbols[order][symbol] + _TRUST * chance) / (seen + _TRUST)
        return np.log(np.minimum(chance, 1.0))


@dataclass
class UrlJudge:
    """Two character models and the calibrated border between their verdicts."""

    accepted: CharacterModel
    rejected: CharacterModel
    border: float = 0.0

    def scores(self, urls: pa.Array) -> np.ndarray:
        """Log-likelihood under the accepted model less that under the rejected one,
        per byte; 0 for null and empty URLs."""
        data, offsets = utf8(urls)
        out = np.zeros(len(offsets) - 1)
        for first, last in blocks(offsets):
            at = offsets[first : last + 1]
            owner, *cells = _cells(data[at[0] : at[-1]], at - at[0])
            gain = self.accepted.log_likelihood(*cells) - self.rejected.log_likelihood(*cells)
            total = np.bincount(owner, gain, minlength=last - first)
            out[first:last] = total / np.maximum(np.diff(at), 1)
        return out


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often the URLs of each verdict meet each cell. Cells of all orders are numbered
    through, those of contexts first."""
    totals = {verdict: np.zeros((2, _ORDERS, _CELLS), np.int64) for verdict in (ALLOW, BLOCK)}
    for batch in batches:
        for verdict, total in totals.items():
            data, offsets = utf8(batch["url"].filter(pc.equal(batch["verdict"], verdict)))
            for first, last in blocks(offsets):
                at = offsets[first : last + 1]
                for kind, tables in enumerate(_cells(data[at[0] : at[-1]], at - at[0])[1:]):
                    for order, cells in enumerate(tables):
                        total[kind, order] += np.bincount(cells, minlength=_CELLS)
    for verdict, total in totals.items():
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([verdict] * len(cell), pa.string()), pa.array(cell), pa.array(total.ravel()[cell])], ["verdict", "cell", "n"]
        )


def _best_border(scored: DataFrame) -> float:
    """Where to part the scores of the two verdicts, each verdict weighing the same. Scores
    are told apart to ``_STEP``, so their number is bounded."""
    steps = scored.groupBy(F.round(F.col("score") / _STEP).alias("step")).agg(
        F.count_if(F.col("verdict") == ALLOW).alias("good"), F.count_if(F.col("verdict") == BLOCK).alias("bad")
    )
    table = steps.orderBy("step").toPandas()
    seen = table["step"].to_numpy() * _STEP
    borders = np.concatenate([[seen[0] - 1], (seen[1:] + seen[:-1]) / 2, [seen[-1] + 1]])
    good, bad = (np.concatenate([[0], np.cumsum(table[kind])]) for kind in ("good", "bad"))
    # In whole numbers, so that equally good borders are equal.
    worth = [int(b) * int(good[-1]) - int(g) * int(bad[-1]) for g, b in zip(good, bad)]
    top = max(worth)
    best = [i for i, w in enumerate(worth) if w == top]
    return float(borders[best[len(best) // 2]])


def train_url_judge(labelled: DataFrame) -> UrlJudge | None:
    """Fit the models to all distinct URLs of ``labelled`` (``url``, ``verdict``).

    About every fifth is held back, and the border is put where it parts the two kinds of
    held-back URLs best, each kind weighing the same. None if one kind has fewer than five
    URLs."""
    urls = labelled.where(F.col("verdict").isin(ALLOW, BLOCK) & (F.length("url") > 0)).select("url", "verdict").distinct()
    # Ranks within ranges of the hash: even a few URLs are parted, and many are in many tasks.
    urls = stored(urls.withColumn("hash", F.xxhash64("url")), "judged-urls")
    sizes = {r["verdict"]: r["count"] for r in urls.groupBy("verdict").count().collect()}
    if min(sizes.get(v, 0) for v in (ALLOW, BLOCK)) < 5:
        return None
    ranges = -(-max(sizes.values()) // _RANGE_URLS)
    part = F.floor((F.col("hash") / 2.0**64 + 0.5) * ranges)
    rank = F.row_number().over(Window.partitionBy("verdict", part).orderBy("hash", "url"))
    urls = stored(urls.select("url", "verdict", (rank % 5 == 1).alias("held")), "ranked-urls")

    counted = urls.where("NOT held").select("url", "verdict").mapInArrow(_count_cells, "verdict STRING, cell BIGINT, n BIGINT")
    table = counted.groupBy("verdict", "cell").agg(F.sum("n").alias("n")).toPandas()
    models = []
    for verdict in (ALLOW, BLOCK):
        cells, mine = np.zeros(2 * _ORDERS * _CELLS), table[table["verdict"] == verdict]
        cells[mine["cell"]] = mine["n"]
        models.append(CharacterModel(*cells.reshape(2, _ORDERS, _CELLS)))
    judge = UrlJudge(*models)
    judge.border = _best_border(urls.where("held").select("verdict", _score(judge, labelled.sparkSession).alias("score")))
    return judge


def _score(judge: UrlJudge, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(judge)

    def score_urls(urls: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(urls))

    return F.arrow_udf(score_urls, DoubleType())("url")


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and
    ``score`` for every row of ``pages`` (``page_id``, ``url``; others are ignored).

    A null or empty URL that no rule fits is blocked, since nothing can be fetched
    from it. If the rules settle fewer than five URLs either way, there is nothing
    to learn from, and all others are allowed with score 0. Repeated rows are judged
    alike. An empty table gives no rows."""
    host, path = url_parts()
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    ruled = ruled.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    outcome = reduce(
        lambda found, rule: found.when(F.col("rule") == rule, F.lit(rules[rule])), rules, F.when(F.lit(False), "")
    )
    ruled = ruled.withColumn("verdict", outcome)
    judge = train_url_judge(ruled)
    if judge is None:
        score, border = F.lit(0.0), 0.0
    else:
        score, border = _score(judge, pages.sparkSession), judge.border
    guess = F.when((F.length("url") > 0) & (F.col("score") >= border), ALLOW).otherwise(BLOCK)
    return ruled.withColumn("score", score).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep, judged by their URLs."""
    return filter_urls(read_table(spark, tables_dir, "pages"))


#: Host, path and rule of every page, stated in SQL over the table ``pages``.
PAGE_RULES_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 1, 's'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '^.*?://([^/?#]*)([^?#]*)', 2, 's') AS path
    FROM pages
)
SELECT page_id, host, path, CASE
    WHEN '.' || host LIKE '%.www.example.com' AND path LIKE '/en/%' THEN 'www.example.com/en/'
    WHEN '.' || host LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
    WHEN '.' || host LIKE '%.net' AND path LIKE '/es/%' THEN 'net/es/'
    WHEN '.' || host LIKE '%.net' AND path LIKE '/fr/%' THEN 'net/fr/'
    WHEN '.' || host LIKE '%.com' AND path LIKE '/%' THEN 'com/'
END AS rule FROM parts
"""
