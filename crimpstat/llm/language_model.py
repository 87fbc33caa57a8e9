"""Score texts by a hierarchical Pitman-Yor language model of word pairs.

Every word is the context of a restaurant whose customers are the words that
follow it. Its tables are the customers of one parent restaurant, which all
contexts share and which itself backs off to equal chances for all known words
and one unknown.

The seating is sampled by Gibbs: in each sweep, all customers of a dish leave
their restaurant together and sit down again, given how the others sat after
the sweep before. Several chains run side by side; the probabilities that they
predict are averaged.

Nothing is held whole anywhere. Documents are tokenized into chunks. A chunk
sends its distinct words and pairs, as hashes with counts, to the buckets their
hashes fall in, and gets back totals over the whole corpus. A frequent pair is
therefore one entry per chunk. Draws depend only on a pair's hash and totals,
so all chunks seat a pair alike without talking to each other; the first chunk
that holds a pair reports its tables.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm.common import held_out, read_table, saved

CHUNK_BYTES = 24_000_000
BUCKET_TOKENS = 2_000_000
KEPT_WORDS = 1_000_000
CHAINS = 3
SWEEPS = 2
CONCENTRATION = 1.0
START, END = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
BLOBS = "chunk long, kind int, bucket int, a binary, b binary, c binary"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")
STATE, TOTALS, TABLES, SEATS = range(4)


def squeeze(values: np.ndarray) -> bytes:
    """An array as compressed byte planes; sorted hashes and small counts shrink well."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def spread(data: bytes, kind) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def mixed(keys: np.ndarray, turn: int = 0) -> np.ndarray:
    keys = (keys ^ np.uint64(turn * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> np.uint64(32)


class TableCounts:
    """How many tables serve a dish, drawn given its customers and the weight of a new table.

    With all others seated, t tables for c customers have a chance in proportion
    to S(c, t) * weight ** t, where S is the generalised Stirling number of the
    discount. Draws for up to ``MOST`` customers come from a small table of these
    chances. Beyond, they lie next to the mean that the chances tend to.
    """

    MOST, LOW, STEP, SLOTS = 1024, -24.0, 0.25, 64

    def __init__(self, discount: float):
        self.discount = discount
        self.sizes = np.unique(np.concatenate([np.arange(2, 33), np.geomspace(33, self.MOST, 40).round().astype(int)]))
        self.log_weights = np.arange(self.LOW, 12, self.STEP)
        middle = (np.arange(self.SLOTS) + 0.5) / self.SLOTS
        several, counts, log_s = [], [], np.zeros(1)
        for c in range(1, self.MOST):
            # S(c + 1, t) = S(c, t - 1) + (c - t * discount) * S(c, t)
            stay = log_s + np.log(c - discount * np.arange(1, c + 1))
            log_s = np.logaddexp(np.append(stay, -np.inf), np.append(-np.inf, log_s))
            if c + 1 in self.sizes:
                chance = log_s + self.log_weights[:, None] * np.arange(1, c + 2)
                chance = np.exp(chance - chance.max(1, keepdims=True))
                above = chance[:, 1:].cumsum(1)
                several.append(above[:, -1] / chance.sum(1))
                counts.append([np.searchsorted(row, middle * row[-1]) + 2 for row in above])
        self.several, self.counts = np.concatenate(several), np.concatenate(counts).astype(np.uint16)

    def limit(self, customers: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Mean tables of many customers: (weight - x) / discount more than one, where x^(1-discount) (x+c)^discount = weight."""
        low, high = np.full(len(weight), -200.0), np.log(weight)
        for _ in range(40):
            x = (low + high) / 2
            over = (1 - self.discount) * x + self.discount * np.log(np.exp(x) + customers) > np.log(weight)
            low, high = np.where(over, low, x), np.where(over, x, high)
        return 1 + (weight - np.exp(low)) / self.discount

    def draw(self, keys: np.ndarray, turn: int, customers: np.ndarray, weight: np.ndarray) -> np.ndarray:
        tables = np.minimum(customers, 1).astype(np.uint32)
        many = np.flatnonzero(customers > 1)
        lots, customers, weight = mixed(keys[many], turn + 1), customers[many], weight[many]
        lot = (lots >> np.uint64(24)).astype(float) / (1 << 40)
        between = (lots >> np.uint64(6) & np.uint64(0x3FFFF)).astype(float) / (1 << 18)
        level = np.clip((np.log(weight) - self.LOW) / self.STEP + between, 0, len(self.log_weights) - 1).astype(np.int64)
        row = np.minimum(np.searchsorted(self.sizes, customers), len(self.sizes) - 1) * len(self.log_weights) + level
        more = np.flatnonzero(lot < self.several[row])
        tables[many[more]] = np.minimum(self.counts[row[more], (lots[more] & np.uint64(self.SLOTS - 1)).astype(np.int64)], customers[more])
        big = np.flatnonzero(customers > self.MOST)
        tables[many[big]] = np.minimum(self.limit(customers[big], weight[big]) + lot[big], customers[big])
        return tables


class Chunk:
    """Tokens of some documents as places in a sorted list of word hashes."""

    def __init__(self, row):
        self.words = spread(row["a"], np.uint64)
        self.tokens = spread(row["b"], np.uint32).astype(np.int64)
        docs = spread(row["c"], np.int64).reshape(-1, 4)  # id, has an id, held out, tokens
        self.ids, self.has_id, self.held, self.sizes = docs.T
        self.starts = np.cumsum(self.sizes) - self.sizes
        start = np.searchsorted(self.words, np.uint64(START))
        self.before = np.concatenate([[start], self.tokens[:-1]])
        self.before[self.starts] = start
        self.learn = np.repeat(self.held == 0, self.sizes)
        self.pair, codes = pd.factorize(self.before * len(self.words) + self.tokens)
        self.first, self.second = np.divmod(codes, len(self.words))
        one = np.uint64(1)
        self.pair_keys = mixed(self.words[self.first] * np.uint64(3) ^ mixed(self.words[self.second])) | one
        self.word_keys = self.words & ~one
        keys = np.concatenate([self.word_keys, self.pair_keys])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.word_counts = np.bincount(self.tokens[self.learn], minlength=len(self.words))
        self.word_counts[start] = (self.held == 0).sum()
        self.pair_counts = np.bincount(self.pair[self.learn], minlength=len(codes))

    def own(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corpus totals in the order of the words and of the pairs."""
        out = np.empty(len(totals), np.int64)
        out[self.order] = totals
        return out[:len(self.words)], out[len(self.words):]


def tokenize(docs: DataFrame, doc_id: str, text: str, parts: int) -> DataFrame:
    """All documents as chunks of tokens: lower-case words and one end each."""

    def build(batches):
        import xxhash
        from pyspark import TaskContext

        part, n, known = TaskContext.get().partitionId(), 0, {}
        rows, tokens, size = [], [], 0

        def chunk():
            every = np.concatenate(tokens)
            words = np.union1d(every, np.array([START, END], np.uint64))
            return pd.DataFrame({"chunk": [part << 32 | n], "kind": [STATE], "bucket": [0], "a": [squeeze(words)],
                                 "b": [squeeze(np.searchsorted(words, every).astype(np.uint32))],
                                 "c": [squeeze(np.array(rows, np.int64).ravel())], "n": [len(every)]})

        for batch in batches:
            for key, value, held in zip(batch["doc_id"], batch["text"], batch["held"]):
                data = (value or "").encode().lower().split()
                if len(known) > KEPT_WORDS:
                    known.clear()
                for w in set(data).difference(known):
                    known[w] = xxhash.xxh64_intdigest(w)
                tokens.append(np.fromiter(map(known.__getitem__, data), np.uint64, len(data)))
                tokens.append(np.array([END], np.uint64))
                rows.append((0 if pd.isna(key) else int(key), not pd.isna(key), held, len(data) + 1))
                size += 8 * len(data) + 8
                if size >= CHUNK_BYTES:
                    yield chunk()
                    rows, tokens, size, n = [], [], 0, n + 1
        if rows:
            yield chunk()

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                        held_out(F.col(doc_id), parts).alias("held")).mapInPandas(build, BLOBS + ", n long"))


def _exchange(sent: DataFrame, merge, schema: str) -> DataFrame:
    return saved(sent.groupBy("bucket").applyInPandas(merge, schema), "language-model")


def _slices(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins and ends in sorted hashes."""
    width = (1 << 64) // buckets + 1
    return np.searchsorted(keys, np.array([min(b * width, (1 << 64) - 1) for b in range(buckets)], np.uint64)).tolist() + [len(keys)]


def score(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", parts: int = 7) -> DataFrame:
    """Log10 probability of every text, and that of single words with one added to each count.

    Learns from the documents that are not held out. Null and empty texts hold
    only their end. Repeated rows are each learned from and returned. An empty
    table gives no rows; without training documents all tokens are unknown.
    """
    chunks = saved(tokenize(docs, doc_id, text, parts), "token-chunks")
    buckets = 1 + (chunks.agg(F.sum("n")).first()[0] or 0) // BUCKET_TOKENS
    chunks = chunks.drop("n")

    def send_counts(batches):
        for batch in batches:
            for _, row in batch.iterrows():
                own = Chunk(row)
                counts = np.concatenate([own.word_counts, own.pair_counts])[own.order].astype(np.uint32)
                at = _slices(own.keys, buckets)
                for b in range(buckets):
                    part = slice(at[b], at[b + 1])
                    yield pd.DataFrame({"chunk": [row["chunk"]], "kind": [TOTALS], "bucket": [b],
                                        "a": [squeeze(own.keys[part])], "b": [squeeze(counts[part])], "c": [b""]})

    def add_counts(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [spread(x, np.uint64) for x in rows["a"]]
        place, every = pd.factorize(np.concatenate(keys))
        totals = np.bincount(place, np.concatenate([spread(x, np.uint32) for x in rows["b"]]), len(every)).astype(np.uint64)
        word = (every & np.uint64(1) == 0) & (every != np.uint64(START & ~1))
        facts = np.zeros((len(rows), 6))
        facts[0] = (totals[word].sum(), (totals[word] > 0).sum(), *[(totals[k] == n).sum() for k in (word, ~word) for n in (1, 2)])
        first = np.diff(np.maximum.accumulate(place), prepend=-1) > 0
        replies = np.split(totals[place] << np.uint64(1) | first, np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"chunk": rows["chunk"], "kind": TOTALS, "bucket": rows["bucket"],
                             "a": list(map(squeeze, replies)), "b": b"", "c": b"", "facts": list(facts)})

    totals = _exchange(chunks.mapInPandas(send_counts, BLOBS), add_counts, BLOBS + ", facts array<double>")
    fact = [totals.agg(*[F.sum(F.col("facts")[i]) for i in range(6)]).first()[i] or 0.0 for i in range(6)]
    n_train, n_words = fact[:2]
    # The usual estimate of a discount from how many entries occur once and twice, drawn to a half where few do.
    word_discount, pair_discount = ((a + 50) / (a + 2 * b + 100) for a, b in (fact[2:4], fact[4:6]))
    dishes, parent_dishes = TableCounts(pair_discount), TableCounts(word_discount)
    growth = math.gamma(CONCENTRATION + 1) / (pair_discount * math.gamma(CONCENTRATION + pair_discount))
    unknown = 1 / (n_words + 1)

    def known(rows: pd.DataFrame):
        """A chunk with its corpus totals, and which pairs it reports."""
        rows = rows.sort_values(["kind", "bucket"])
        own = Chunk(rows.iloc[0])
        replies = np.concatenate([spread(x, np.uint64) for x in rows["a"][rows["kind"] == TOTALS]]).astype(np.int64)
        words, pairs = own.own(replies)
        return rows, own, words >> 1, pairs >> 1, pairs & 1

    def restaurants(rows: pd.DataFrame, parent: list):
        """Tables of each context and the parent's chance of each word, by chain, after a sweep.

        ``parent`` holds the parent's customers and tables of every chain.
        """
        replies = rows[rows["kind"] == TABLES]
        opened = np.concatenate([spread(x, np.uint32).reshape(CHAINS, -1) for x in replies["a"]], axis=1)
        left = np.concatenate([spread(x, np.float32).reshape(CHAINS, -1) for x in replies["b"]], axis=1)
        return opened, [(own + (CONCENTRATION + word_discount * n_tables) * unknown) / (CONCENTRATION + n_customers)
                        for own, (n_customers, n_tables) in zip(left.astype(float), parent)]

    def sweep(state: DataFrame, turn: int, parent: list | None) -> tuple[DataFrame, list]:
        """Seat all customers again; return what each chunk needs to know of it, and the parent's size by chain."""

        def send_tables(rows: pd.DataFrame) -> pd.DataFrame:
            rows, own, words, pairs, reports = known(rows)
            if parent:
                opened, chance = restaurants(rows, parent)
            else:  # as many tables as restaurants of their size are expected to have, and plain word frequencies
                opened = [growth * np.maximum(words, 1.0) ** pair_discount] * CHAINS
                chance = [words / max(1.0, n_train)] * CHAINS
            seats = np.array([dishes.draw(own.pair_keys, turn * CHAINS + i, pairs, (
                CONCENTRATION + pair_discount * opened[i][own.first]) * chance[i][own.second]) for i in range(CHAINS)])
            opened, arrived = (np.array([np.bincount(at, s * reports, len(own.words)) for s in seats]).astype(np.uint32)
                               for at in (own.first, own.second))
            at, chunk = _slices(own.words, buckets), rows["chunk"].iloc[0]
            sent = [(chunk, TABLES, b, *[squeeze(x[..., at[b]:at[b + 1]]) for x in (own.words, opened, arrived)])
                    for b in range(buckets)]
            if turn == SWEEPS - 1:
                sent.append((chunk, SEATS, chunk % buckets, squeeze(seats), b"", b""))
            return pd.DataFrame(sent, columns=["chunk", "kind", "bucket", "a", "b", "c"])

        def add_tables(rows: pd.DataFrame) -> pd.DataFrame:
            seats, rows = rows[rows["kind"] == SEATS], rows[rows["kind"] == TABLES]
            keys = [spread(x, np.uint64) for x in rows["a"]]
            place, every = pd.factorize(np.concatenate(keys))
            opened, arrived = (np.array([np.bincount(place, x, len(every)) for x in np.concatenate(
                [spread(x, np.uint32).reshape(CHAINS, -1) for x in rows[c]], axis=1)]).astype(np.int64) for c in "bc")
            shared = np.array([parent_dishes.draw(every, turn * CHAINS + i, arrived[i], np.full(len(every), (
                CONCENTRATION + word_discount * (parent[i][1] if parent else n_words)) * unknown)) for i in range(CHAINS)])
            left = (arrived - word_discount * shared).astype(np.float32)
            ends = np.cumsum([len(k) for k in keys])[:-1]
            facts = np.zeros((len(rows), 2 * CHAINS))
            facts[0] = np.concatenate([arrived.sum(1), shared.sum(1)])
            replies = pd.DataFrame({"chunk": rows["chunk"], "kind": TABLES, "bucket": rows["bucket"],
                                    "a": [squeeze(opened.astype(np.uint32)[:, p]) for p in np.split(place, ends)],
                                    "b": [squeeze(left[:, p]) for p in np.split(place, ends)], "c": b"", "facts": list(facts)})
            return pd.concat([replies, seats.assign(facts=[np.zeros(2 * CHAINS)] * len(seats))])

        seated = _exchange(state.groupBy("chunk").applyInPandas(send_tables, BLOBS), add_tables, BLOBS + ", facts array<double>")
        sums = [x or 0.0 for x in seated.agg(*[F.sum(F.col("facts")[i]) for i in range(2 * CHAINS)]).first()]
        return seated.drop("facts"), list(zip(sums[:CHAINS], sums[CHAINS:]))

    counted = chunks.unionByName(totals.drop("facts"))
    state, parent = counted, None
    for turn in range(SWEEPS):
        seated, parent = sweep(state, turn, parent)
        state = counted.unionByName(seated)

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        rows, own, words, pairs, _ = known(rows)
        opened, back_off = restaurants(rows, parent)
        seats = spread(rows["a"][rows["kind"] == SEATS].iloc[0], np.uint32).reshape(CHAINS, -1)
        chance = sum(pairs - pair_discount * seats[i] + (CONCENTRATION + pair_discount * opened[i][own.first])
                     * back_off[i][own.second] for i in range(CHAINS)) / CHAINS / (CONCENTRATION + words[own.first])
        base = np.log10((words + 1) / (n_train + n_words + 1))
        per_doc = lambda values: np.add.reduceat(values, own.starts)
        return pd.DataFrame({
            "doc_id": pd.array(np.where(own.has_id, own.ids, 0), "Int64").copy() if own.has_id.all()
            else pd.array([i if h else None for i, h in zip(own.ids, own.has_id)], "Int64"),
            "held_out": own.held == 1, "n_tokens": own.sizes, "n_known": per_doc((words > 0)[own.tokens].astype(np.int64)),
            "train_tokens": int(n_train), "base_score": per_doc(base[own.tokens]), "score": per_doc(np.log10(chance)[own.pair])})

    return state.groupBy("chunk").applyInPandas(finish, SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return score(read_table(spark, data_dir, "documents"))
