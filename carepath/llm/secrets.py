"""Secret scan: fixed patterns plus a character network for secrets they miss.

The patterns find assignments to password-like names, access keys and long
hexadecimal strings; these findings always stay. Any other run of key-like
characters with both letters and digits is a candidate. A small convolutional
network in numpy reads each whole candidate with the characters around it. It
learns from the corpus itself: all pattern findings in all documents are the
labelled secrets, all other runs of characters with a digit, which every candidate
has, are the labelled rest. Where they are more than one task should hold, tasks
learn side by side from a part each and average what they learnt after every turn.
Scores are calibrated on held-out findings, and the threshold is the highest one
that still recalls ``RECALL`` of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.session import run_dir
from carepath.sources.tables import load

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "learned")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
#: Any longer run of characters; those with a digit that are no secrets teach the network what to leave alone.
RUN = re.compile(r"[^\s\"']{10,}")
DIGIT = re.compile("[0-9]")

#: Examples that one task learns from, and the fewest of each kind among them, if there are so many.
SHARD, LEAST = 50_000, 2_000
#: Characters read before and after a candidate, and the most that one example to learn from has; longer ones lose their middle.
AROUND, EXAMPLE = 16, 512
#: Characters that the network reads at once.
STEP = 65_536
FILTERS, REACH = 16, 5
RECALL = 0.95
#: Steps of learning, of ``BATCH`` examples each, and how often tasks average their networks meanwhile.
ROUNDS, BATCH, TURNS = 200, 512, 8
SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of pattern findings, in code points, in order."""
    low = text.lower()
    spans = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    if any(name in low for name in ASSIGN_NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    return sorted(spans)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Key-like runs that no pattern finding touches."""
    return [m.span() for m in CANDIDATE.finditer(text) if not any(s < m.end() and m.start() < e for s, _, e in spans)]


def _classes() -> np.ndarray:
    """Kind of each character below 128: 0 other, letters by case and hexadecimal use, digits, and signs."""
    kind = np.zeros(128, np.int64)
    for k, characters in enumerate(("abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\n",
                                    "=:", "\"'`", "+/_-", ".,;", "@"), 1):
        for c in characters:
            kind[ord(c)] = k
    return kind


CLASSES = _classes()
N_CLASSES = int(CLASSES.max()) + 2


def view(text: str, start: int, end: int) -> str:
    """The characters the network reads for a candidate: all of its own and those around it."""
    return text[max(0, start - AROUND):start].rjust(AROUND, "\n") + text[start:end] + text[end:end + AROUND].ljust(AROUND, "\n")


def example(text: str, start: int, end: int) -> str:
    """The ``view`` in bounded length."""
    if end - start > EXAMPLE:
        return view(text, start, start + EXAMPLE // 2)[:-AROUND] + view(text, end - EXAMPLE // 2, end)[AROUND:]
    return view(text, start, end)


def _kinds(views: list[str]) -> np.ndarray:
    """The kinds of all characters, one view after the other."""
    codes = np.frombuffer("".join(views).encode("utf-32-le"), "<u4")
    return np.where(codes < 128, CLASSES[np.minimum(codes, 127)], N_CLASSES - 1).astype(np.uint8)


def _answers(filters: np.ndarray, shift: np.ndarray, kinds: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """What each filter answers at each position; 0 where it would reach into the next view."""
    n = len(kinds) - REACH + 1
    h = shift + sum(filters[i][kinds[i:n + i]] for i in range(REACH))
    return np.maximum(h, 0) * (owner[:n] == owner[REACH - 1:])[:, None]


class Network(NamedTuple):
    filters: np.ndarray  # (place, kind of character, filter)
    shift: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float
    threshold: float

    def logits(self, views: list[str]) -> np.ndarray:
        sizes = np.array([len(v) for v in views])
        kinds, owner = _kinds(views), np.repeat(np.arange(len(views)), sizes)
        total = np.zeros((len(views), FILTERS))
        for at in range(0, len(kinds) - REACH + 1, STEP):
            part = slice(at, at + STEP + REACH - 1)
            h = _answers(self.filters, self.shift, kinds[part], owner[part])
            own, first = np.unique(owner[part][:len(h)], return_index=True)
            total[own] += np.add.reduceat(h, first, axis=0)
        return total / (sizes - REACH + 1)[:, None] @ self.weights + self.bias

    def finds(self, views: list[str]) -> np.ndarray:
        """Whether each view shows a secret."""
        return 1 / (1 + np.exp(-self.scale * self.logits(views))) >= self.threshold


def untrained(rng: np.random.Generator) -> list[np.ndarray]:
    """The network's numbers before the first step, then the running means of their slopes and of the slopes' squares."""
    p = [rng.normal(0, 0.2, (REACH, N_CLASSES, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
         rng.normal(0, 0.2, FILTERS).astype(np.float32), np.zeros(1, np.float32)]
    return p + [np.zeros_like(a) for a in p + p]


def learn(state: list[np.ndarray], views: list[str], y: np.ndarray, batches: Iterable[np.ndarray], done: int = 0) -> list[np.ndarray]:
    """``state`` after one more step for each of ``batches``, which number the ``views`` to read; both kinds weigh the same."""
    p, mean, square = state[:4], state[4:8], state[8:]
    share = y.mean()
    weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
    for step, some in enumerate(batches, done + 1):
        sizes = np.array([len(views[i]) for i in some])
        kinds, owner = _kinds([views[i] for i in some]), np.repeat(np.arange(len(some)), sizes)
        h, places = _answers(p[0], p[1], kinds, owner), (sizes - REACH + 1).astype(np.float32)
        pooled = np.add.reduceat(h, np.cumsum(sizes) - sizes, axis=0) / places[:, None]
        error = (1 / (1 + np.exp(-(pooled @ p[2] + p[3]))) - y[some]) * weight[some] / len(some)
        back = (error / places)[owner[:len(h)], None] * p[2] * (h > 0)
        hot = np.eye(N_CLASSES, dtype=np.float32)[kinds]
        slopes = [np.stack([hot[i:len(h) + i].T @ back for i in range(REACH)]), back.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]
        for i, g in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            p[i] = p[i] - 0.03 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return p + mean + square


def calibrated(net: Network, logit: np.ndarray, truth: np.ndarray, times: np.ndarray) -> Network:
    """``net`` with the scale and threshold that suit held-out examples; each logit was seen so many ``times``."""
    # The scale of the logits under which held-out labels are most likely.
    loss = lambda s: float(np.average(np.logaddexp(0, np.where(truth == 1, -s, s) * logit), weights=times))
    scale = min(np.geomspace(0.1, 10, 41), key=loss)
    order = np.argsort(logit[truth == 1])
    found, upto = 1 / (1 + np.exp(-scale * logit[truth == 1][order])), np.cumsum(times[truth == 1][order])
    if not len(found):
        return net._replace(scale=float(scale))
    last = found[np.searchsorted(upto, int((1 - RECALL) * upto[-1]), side="right")]
    # Equal views may score differently by rounding, so the threshold lies a little below the last finding to recall.
    return net._replace(scale=float(scale), threshold=float(last) * (1 - 1e-4))


def network(state: list[np.ndarray]) -> Network:
    return Network(*state[:3], float(state[3][0]), 1.0, 0.5)


def train(views: list[str], secret: np.ndarray) -> Network | None:
    """Fit the network; None when either kind of example has fewer than ten."""
    if min(secret.sum(), (~secret).sum()) < 10:
        return None
    y = secret.astype(np.float32)
    held = np.arange(len(y)) % 4 == 0
    rng = np.random.default_rng(5)
    state, own = untrained(rng), [v for v, h in zip(views, held, strict=True) if not h]
    net = network(learn(state, own, y[~held], (rng.choice(len(own), min(BATCH, len(own)), replace=False) for _ in range(ROUNDS))))
    return calibrated(net, net.logits([v for v, h in zip(views, held, strict=True) if h]), y[held], np.ones(held.sum()))


def train_in_shards(found: DataFrame, counts: dict[bool, int], shard: int) -> Network:
    """Fit the network to more examples than one task should hold.

    A quarter is held out for calibration. The rest is dealt to shards of about
    ``shard`` examples; of a rare kind each example goes to several. In every turn
    each shard goes on from the common network through its next batches, and the
    mean of the results is the next common network. All turns together read each
    shard at least once.
    """
    shards = -(-max(counts.values()) // shard)
    copies = {kind: min(shards, -(-LEAST * shards // n)) for kind, n in counts.items()}
    found = found.withColumn("hash", F.xxhash64("view"))
    held = F.pmod("hash", F.lit(4)) == 0
    copy = F.explode(F.sequence(F.lit(1), F.when(F.col("secret"), copies[True]).otherwise(copies[False])))
    dealt = (found.where(~held).withColumn("copy", copy)
             .select(F.pmod(F.shiftright("hash", 2) + F.col("copy"), F.lit(shards)).alias("shard"), "hash", "view", "secret")
             .repartition("shard").persist())
    state, steps = untrained(np.random.default_rng(5)), ROUNDS // TURNS
    shapes, ends = [a.shape for a in state], np.cumsum([a.size for a in state])[:-1]

    def next_batches(state: list[np.ndarray], done: int):
        def of_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("hash", "ascending"), ("view", "ascending"), ("secret", "ascending")])
            y = rows["secret"].to_numpy().astype(np.float32)
            order = np.random.default_rng(3).permutation(len(y))
            batches = (order[np.arange(i * BATCH, (i + 1) * BATCH) % len(y)] for i in range(done, done + steps))
            after = learn(state, rows["view"].to_pylist(), y, batches, done)
            return pa.table({"state": pa.array([np.concatenate([a.ravel() for a in after]).astype(float)], pa.list_(pa.float64()))})

        return of_shard

    for turn in range(TURNS):
        means = (dealt.groupBy("shard").applyInArrow(next_batches(state, turn * steps), "state array<double>")
                 .select(F.posexplode("state")).groupBy("pos").agg(F.avg("col").alias("mean")).collect())
        flat = np.array([r["mean"] for r in sorted(means)], np.float32)
        state = [a.reshape(shape) for a, shape in zip(np.split(flat, ends), shapes, strict=True)]
    dealt.unpersist()
    net = network(state)

    def scored(batches):
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(net.logits(batch.column(0).to_pylist()), pa.float64()), batch.column(1)],
                                                 names=["logit", "secret"])

    # Counts of logits to three places, which are few however many examples there are.
    logits = (found.where(held).select("view", "secret").mapInArrow(scored, "logit double, secret boolean")
              .groupBy(F.floor(F.col("logit") * 1000).alias("logit"), "secret").count().collect())
    return calibrated(net, np.array([r["logit"] / 1000 for r in logits]), np.array([r["secret"] for r in logits], int),
                      np.array([r["count"] for r in logits]))


def labelled_views(text: str) -> tuple[list[str], list[str]]:
    """Views of the pattern findings in ``text`` and of other runs of characters with a digit."""
    spans = base_spans(text)
    secret = [example(text, s, e) for s, kind, e in spans if kind]
    if len(secret) < len(spans):
        secret += [example(text, *m.span(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    others = [m for m in RUN.finditer(text) if DIGIT.search(m.group())]
    return secret, [example(text, *m.span()) for m in others if not any(s < m.end() and m.start() < e for s, _, e in spans)]


def labelled_findings(docs: DataFrame) -> DataFrame:
    """All different views of pattern findings (``secret`` true) and of other runs of characters in ``docs``."""
    def findings(batches):
        for batch in batches:
            rows = {(v, kind) for text in batch.column(0).to_pylist()
                    for views, kind in zip(labelled_views(text or ""), (True, False), strict=True) for v in views}
            yield pa.RecordBatch.from_arrays([pa.array([v for v, _ in rows], pa.string()), pa.array([k for _, k in rows], pa.bool_())],
                                             names=["view", "secret"])

    return docs.select("text").mapInArrow(findings, "view string, secret boolean").distinct()


def fit(docs: DataFrame, shard: int = SHARD) -> Network | None:
    """Train on all labelled findings in ``docs``; None when either kind has fewer than ten."""
    path = run_dir(docs.sparkSession, "secrets")
    labelled_findings(docs).write.parquet(path)  # read several times below
    found = docs.sparkSession.read.parquet(path)
    counts = {True: 0, False: 0} | {r["secret"]: r["count"] for r in found.groupBy("secret").count().collect()}
    if min(counts.values()) < 10:
        return None
    if sum(counts.values()) > shard:
        return train_in_shards(found, counts, shard)
    rows = sorted((r["view"], r["secret"]) for r in found.collect())
    rows = [rows[i] for i in np.random.default_rng(3).permutation(len(rows))]
    return train([r[0] for r in rows], np.array([r[1] for r in rows], bool))


def scan(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``, and all ``spans``.

    Spans are ordered by start and kind and count code points of the given
    text, end exclusive. A null text has none and stays null.
    """
    def of_text(text: str | None) -> tuple[str | None, list[dict]]:
        spans = base_spans(text or "")
        other = candidates(text or "", spans)
        if other and network:
            finds = network.finds([view(text, s, e) for s, e in other])
            spans = sorted(spans + [(s, 3, e) for (s, e), found in zip(other, finds, strict=True) if found])
        if not spans:
            return text, []
        kept, at = [], 0
        for start, _, end in spans:
            if start >= at:
                kept += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*kept, text[at:]]), [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]

    def found(batches):
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            rows = [of_text(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in carried], pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], kind)], names=[*carried, "text", "spans"])

    carried = [c for c in docs.columns if c not in ("text", "spans")]
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.mapInArrow(found, f"{kept}, text string, spans {SPANS}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document: counts by pattern, a digest of the pattern findings, and all spans."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan(docs, fit(docs)).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
