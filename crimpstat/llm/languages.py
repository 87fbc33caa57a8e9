"""Language identification by error-correcting output codes.

Each language gets a codeword of bits. One binary classifier over hashed byte
n-grams predicts each bit, and a text gets the language whose codeword fits the
predicted bits at the least loss. Bits that were predicted well on the training
rows weigh more. A text whose best two languages are nearly as close to each
other as to the text is flagged as ambiguous. A text fits no known language if
no codeword is close or if most of its letters occur in none of the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm.common import bounded_sample, held_out, read_table, row_key
from crimpstat.llm.linear import WIDTH, least_squares, ngram_shares

UNKNOWN = "und"
#: Loss of a codeword if no bit says anything; a text whose best loss is higher fits no language.
NO_FIT = float(np.log(2))
#: Labelled documents that the bit classifiers are fitted on.
TRAINING_ROWS = 3000
PREDICTION = "doc_id long, held_out boolean, lang_pred string, score double, ambiguous boolean, fits boolean, row_key long"


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    bit_weights: np.ndarray
    weights: np.ndarray  # n-grams and intercept x bits
    sharpness: float
    letters: frozenset[str]

    def fits(self, text: str, losses: np.ndarray) -> bool:
        """Whether the text may be in one of the languages at all."""
        text = text.lower()
        letters = set(filter(str.isalpha, set(text)))
        other = letters - self.letters
        return bool(losses.min() <= NO_FIT and (not other or 2 * sum(map(text.count, other)) <= sum(map(text.count, letters))))

    def losses(self, text: str) -> np.ndarray:
        """The weighted loss of each language's codeword."""
        margins = scaled(ngram_shares(text)[None])[0] @ self.weights[:-1] + self.weights[-1]
        return np.log1p(np.exp(-np.clip(4 * self.codes * margins, -30, 30))) @ self.bit_weights

    def shares(self, loss: np.ndarray) -> np.ndarray:
        """How likely each language is, from the losses."""
        fit = np.exp(-self.sharpness * (loss - loss.min()))
        return fit / fit.sum()


def scaled(shares: np.ndarray) -> np.ndarray:
    """Square roots keep a few frequent n-grams from hiding all others."""
    return np.sqrt(shares)


def codewords(n: int) -> np.ndarray:
    """Distinct codewords: every split of few languages, else random splits of many."""
    if n == 1:
        return np.ones((1, 1))
    if n <= 5:
        splits = [[1 if k == 0 or code >> (k - 1) & 1 else -1 for k in range(n)] for code in range(2 ** (n - 1) - 1)]
        return np.array(splits, float).T
    draw, bits = np.random.default_rng(7), 10 * int(np.ceil(np.log2(n)))
    tries = [draw.permuted(np.tile(np.where(np.arange(n) % 2, 1.0, -1.0)[:, None], bits), axis=0) for _ in range(50)]
    return min(tries, key=lambda c: (c @ c.T - 2 * bits * np.eye(n)).max())


def fit_languages(texts: list[np.ndarray], languages: list[str], letters: frozenset[str]) -> LanguageModel | None:
    """A model from n-gram shares and their languages; None without any."""
    names = sorted(set(languages))
    if not names:
        return None
    codes = codewords(len(names))
    features = scaled(np.vstack(texts))
    targets = codes[[names.index(x) for x in languages]]
    weights = least_squares(features, targets, 0.05)
    right = ((features @ weights[:-1] + weights[-1]) * targets > 0).mean(axis=0)
    bits = np.maximum(right - 0.5, 0.01)
    return LanguageModel(names, codes, bits / bits.sum(), weights, 4.0, letters)


def train(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
          limit: int = TRAINING_ROWS) -> LanguageModel | None:
    """Fit on about ``limit`` documents at most that have a language and are not held out, as many of each language."""
    known = docs.where(~held_out(F.col(doc_id), 4) & F.col(lang).isNotNull() & (F.length(F.col(text)) > 0))

    def shares(batches):
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "letters": ["".join(filter(str.isalpha, set(t.lower()))) for t in batch["text"]],
                                "shares": [ngram_shares(t).astype(np.float32).tobytes() for t in batch["text"]]})

    rows = (bounded_sample(known, [doc_id, text], limit, by=lang)
            .select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
            .mapInPandas(shares, "lang string, letters string, shares binary").toPandas())
    return fit_languages([np.frombuffer(x, np.float32).astype(float) for x in rows["shares"]], list(rows["lang"]),
                         frozenset("".join(rows["letters"])))


def identify(docs: DataFrame, model: LanguageModel | None, doc_id: str = "doc_id", text: str = "text",
             margin: float = 0.2) -> DataFrame:
    """Nearest language of every document, with its score and whether it is ambiguous and fits.

    Null texts and texts without a letter are ``und`` with score 0 and do not fit. Without a model the language of all other texts is
    null, with score 0. A text is ambiguous if its best language leads the
    next by less than ``margin``. Repeated rows are each returned.
    """

    def predict(batches):
        for batch in batches:
            found = []
            for value in batch["text"]:
                if not value or not any(map(str.isalpha, value)):
                    found.append((UNKNOWN, 0.0, False, False))
                    continue
                if model is None:
                    found.append((None, 0.0, False, True))
                    continue
                losses = model.losses(value)
                shares = model.shares(losses)
                best = int(shares.argmax())
                rest = np.delete(shares, best).max(initial=0.0)
                found.append((model.languages[best], float(shares[best]), bool(shares[best] - rest < margin),
                              model.fits(value, losses)))
            out = pd.DataFrame(found, columns=["lang_pred", "score", "ambiguous", "fits"])
            yield pd.concat([batch[["doc_id", "held_out", "row_key"]].reset_index(drop=True), out], axis=1)

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), held_out(F.col(doc_id), 4).alias("held_out"),
                        row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"))
            .mapInPandas(predict, PREDICTION))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return identify(docs, train(docs)).drop("row_key")
