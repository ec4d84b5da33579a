"""Personal data in texts: exact patterns, and further spans found by weak supervision.

Well-formed e-mail and IP addresses, card numbers and phone numbers always count.
Looser candidates (long numbers, keys and tokens, phone numbers without a country
code) are judged. Three labelers vote on each: its form, a gazetteer of known
beginnings, and cue words before it. Expectation-maximisation estimates how
reliable they are, and the resulting probabilities train a classifier over
span features, which decides.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.corpus import documents
from tradewind.llm.weak_labels import ABSTAIN, posteriors

BASE_KINDS = ("email", "ip", "card", "phone")
FURTHER_KINDS = ("account", "secret", "local_phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

_CANDIDATES = {
    "account": re.compile(r"(?<![0-9A-Za-z])[0-9](?:[\x20-]?[0-9]){11,}(?![0-9A-Za-z])"),
    "secret": re.compile(r"(?<![0-9A-Za-z_-])[0-9A-Za-z_-]{20,}+"),
    "local_phone": re.compile(r"(?<![+0-9])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
}
# Forms that such data have: digits of an account, hexadecimal digests and keys, area codes.
_FORMS = {
    "account": re.compile(r"(?:[0-9]{16}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\Z"),
    "secret": re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{64}|(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).{24,})\Z", re.S),
    "local_phone": re.compile(r"\([0-9]{3}\)\x20[0-9]{3}-[0-9]{4}\Z"),
}
# Known beginnings: card issuers, key prefixes of common services, toll-free and common area codes.
_BEGINNINGS = {
    "account": ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65"),
    "secret": ("AKIA", "ghp_", "gho_", "sk-", "sk_", "pk_", "xoxb-", "xoxp-", "AIza", "eyJ"),
    "local_phone": ("(800", "(888", "(877", "800", "888", "877"),
}
_CUES = {
    "account": re.compile(r"account|card|iban|konto|compte|cuenta|number|nr\b|no\b", re.I),
    "secret": re.compile(r"token|secret|password|passwd|key|bearer|auth", re.I),
    "local_phone": re.compile(r"phone|tel|call|fax|mobile|whatsapp", re.I),
}
CUE_CHARS = 24
FEATURES = 24

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address starts as far left of its @ as its characters and the address before it allow."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by kind and start. Matches that fail their check are dropped."""
    spans = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and _luhn(digits):
                    spans.append(("card", *m.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGIT.findall(m[0])) <= 15]
    return spans


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, list[int], list[float]]]:
    """Looser spans that touch no ``taken`` one, with the labelers' votes and features for the classifier."""
    if not _DIGIT.search(text):
        return
    taken = sorted((a, b) for _, a, b in taken)
    for number, (kind, pattern) in enumerate(_CANDIDATES.items()):
        for m in pattern.finditer(text):
            found, (a, b) = m[0], m.span()
            digits = len(_DIGIT.findall(found))
            if kind == "secret" and not 0 < digits < len(found) or any(x < b and a < y for x, y in taken):
                continue
            before = text[max(0, a - CUE_CHARS) : a]
            votes = [
                int(bool(_FORMS[kind].match(found))),
                1 if found.startswith(_BEGINNINGS[kind]) else ABSTAIN,
                1 if _CUES[kind].search(before) else ABSTAIN,
            ]
            features = np.zeros(FEATURES)
            features[[number, 3 + min(len(found) // 8, 7), 11 + min(8 * digits // len(found), 7)]] = 1
            features[19:22] = [v == 1 for v in votes]
            features[22] = before.rstrip().endswith(('"', "'", "=", ":"))
            features[23] = 1
            yield (kind, a, b), votes, features.tolist()


def learn_classifier(docs: DataFrame) -> np.ndarray:
    """Weights of the span classifier: from the votes on all candidates in ``docs`` (text)."""

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(v, f) for t in batch["text"] for _, v, f in candidates(t, base_spans(t))]
            yield pd.DataFrame(rows, columns=["votes", "features"])

    # Equal candidates are one row with a count, so what reaches the driver grows with their kinds, not with the corpus.
    texts = docs.where("text is not null").select("text")
    kinds = texts.mapInPandas(label, "votes array<int>, features array<double>").groupBy("votes", "features").count()
    seen = kinds.toPandas()
    if seen.empty:
        return np.zeros(FEATURES)
    votes, counts = np.array(seen["votes"].tolist()), seen["count"].to_numpy(float)
    wanted, features = posteriors(votes, counts), np.array(seen["features"].tolist())
    weights, share = np.zeros(FEATURES), counts / counts.sum()
    for _ in range(2_000):
        chance = 1 / (1 + np.exp(-features @ weights))
        weights -= 1.0 * (features.T @ ((chance - wanted) * share) + 1e-4 * weights)
    return weights


def find_spans(text: str | None, weights: np.ndarray) -> list[Span]:
    """All personal data of a text, the exact patterns first, by kind and start. Code points, end exclusive."""
    base = base_spans(text or "")
    judged = candidates(text or "", base)
    return base + [span for span, _, features in judged if np.dot(features, weights) >= 0]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (doc_id, text), found in its whole text.

    Returns doc_id, the number of spans of each exact kind, ``base_sha256`` over
    these spans and ``spans`` with all spans, both written as kind:start:end and
    joined by commas. A null text is empty and has none.
    """
    weights = learn_classifier(docs)

    @F.pandas_udf(", ".join(f"n_{k} long" for k in BASE_KINDS) + ", base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = find_spans(text, weights)
            base = [s for s in spans if s[0] in BASE_KINDS]
            counts = [sum(s[0] == k for s in base) for k in BASE_KINDS]
            rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
        return pd.DataFrame(rows, columns=[*(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans"])

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets, such as [email]."""
    weights = learn_classifier(docs)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            end, parts = 0, []
            for kind, a, b in sorted(find_spans(text, weights), key=lambda s: s[1:]):
                if b > end:
                    # Spans of different kinds can overlap; what is left of the later one goes as well.
                    parts += [text[end:a], f"[{kind}]"] if a >= end else []
                    end = b
            out.append("".join([*parts, text[end:]]) if end else text)
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", mask("text"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data of every document."""
    return personal_data(documents(spark, base))
