"""Personal-data scans: fixed patterns, and a skip-chain random field that finds further ones."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelmart.llm.batches import map_batches
from panelmart.llm.crf import ChainCrf, Run, loopy_marginals
from panelmart.llm.entities import Span, context_features, digest, listed, overlap_test, shape, training_runs

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["O", *[f"{part}-{kind}" for kind in KINDS for part in "BI"]]

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Tokens that may hold personal data: those with a digit or an at sign. All others are fixed to outside.
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
_EDGES = "\"'`.,;:!?*#$%&|<>[]{}"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses around each at sign: the local part reaches back to the last match at most."""
    spans, low, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > low and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            low = domain.end()
            spans.append((start, low, "email"))
        at = text.find("@", at + 1)
    return spans


def base_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, payment card and international phone numbers, by pattern."""
    spans = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) < 256 for part in m[0].split(".")):
            spans.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), m.end(), "phone"))
    return spans


def token_runs(text: str) -> tuple[list[Run], list[list[tuple[int, int]]]]:
    """Runs of neighbouring tokens that may hold personal data, with their positions."""
    runs, places, last = [], [], -2
    for m in _TOKEN.finditer(text):
        token = m[0].strip(_EDGES)
        if not token:
            continue
        start = m.start() + len(m[0]) - len(m[0].lstrip(_EDGES))
        digits = sum(c.isdigit() for c in token)
        features = [
            f"shape={shape(token)}",
            f"length={min(len(token), 24)}",
            f"digits={min(digits, 20)}",
            f"at={'@' in token}",
            f"dots={min(token.count('.'), 4)}",
            f"plus={token.startswith('+')}",
            *context_features(text, start, start + len(token)),
            "bias",
        ]
        if m.start() == last + 1:
            runs[-1].features.append(features)
            places[-1].append((start, start + len(token)))
        else:
            runs.append(Run([features]))
            places.append([(start, start + len(token))])
        last = m.end()
    return runs, places


def labelled_runs(text: str) -> list[Run]:
    """Token runs labelled by the patterns."""
    runs, places = token_runs(text)
    spans, at = sorted(base_spans(text)), 0
    for run, tokens in zip(runs, places):
        before = None
        for start, end in tokens:
            while at < len(spans) and spans[at][1] <= start:
                at += 1
            span = spans[at] if at < len(spans) and spans[at][0] < end else None
            run.labels.append(0 if span is None else 1 + 2 * KINDS.index(span[2]) + (span is before))
            before = span
    return runs


def similar_tokens(text: str, tokens: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links between tokens of equal letters and digits, each to the next such token.

    Case and punctuation don't matter. A chain of links joins any number of
    repeats, so links grow with the tokens and not with their pairs.
    """
    last: dict[str, int] = {}
    links = []
    for i, (start, end) in enumerate(tokens):
        key = "".join(filter(str.isalnum, text[start:end].lower()))
        if len(key) >= 3:
            if key in last:
                links.append((last[key], i))
            last[key] = i
    return links


def learn_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 1000
) -> tuple[ChainCrf, np.ndarray]:
    """The token model, and the potential that similar tokens of one document share.

    Both are trained on a bounded sample of documents labelled by the patterns:
    the chain by its likelihood, the shared potential by how often tokens of one
    shape and length have one label within a document.
    """
    sample = training_runs(docs, labelled_runs, id_col, text_col, sample_docs)
    model = ChainCrf(LABELS).fit([run for doc in sample for run in doc])
    agree = differ = 1
    for doc in sample:
        last: dict[tuple[str, ...], int] = {}
        for run in doc:
            for names, label in zip(run.features, run.labels):
                look = tuple(names[:3])
                if look in last:
                    agree += last[look] == label
                    differ += last[look] != label
                last[look] = label
    return model, np.eye(len(LABELS)) * min(3.0, max(0.0, math.log(agree / differ)))


def find_personal_data(
    text: str, model: ChainCrf, agreement: np.ndarray, confidence: float = 0.9
) -> tuple[list[Span], list[Span]]:
    """The pattern spans of a text, and those that the model adds where no pattern matched."""
    runs, places = token_runs(text)
    if not runs:
        return [], []
    base, tokens = base_spans(text), [t for run in places for t in run]
    links = similar_tokens(text, tokens)
    chances = loopy_marginals([model.emissions(r) for r in runs], model.transitions(), links, agreement)
    added: list[Span] = []
    for (start, end), chance in zip(tokens, chances):
        label = int(chance.argmax())
        if label == 0 or chance[label] < confidence:
            continue
        kind, inside = KINDS[(label - 1) // 2], label % 2 == 0
        if inside and added and added[-1][2] == kind and start - added[-1][1] <= 2:
            added[-1] = (added[-1][0], end, kind)
        elif not inside:
            added.append((start, end, kind))
    known = overlap_test(base)
    return base, [s for s in added if not known(s[0], s[1])]


def scan_personal_data(
    docs: DataFrame, model: tuple[ChainCrf, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Find personal data in every whole text.

    Returns the id column; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the
    pattern matches of each kind; ``n_learned``, the spans that only the model
    found; ``base_sha256``, a digest of the pattern spans; and ``spans``, all
    spans as ``kind:start:end`` in code points. A null text is an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text in batch.column("text").to_pylist():
            base, added = find_personal_data(text or "", *shared.value)
            kinds = [kind for _, _, kind in base]
            counts = {f"n_{kind}": kinds.count(kind) for kind in KINDS} | {"n_learned": len(added)}
            all_spans = listed(base + added, KINDS)
            rows.append(counts | {"base_sha256": digest(listed(base, KINDS)), "spans": all_spans})
        found = pa.RecordBatch.from_pylist(rows)
        return pa.record_batch([batch.column("id"), *found.columns], ["id", *found.schema.names])

    keyed = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    counts = ", ".join(f"n_{kind} bigint" for kind in [*KINDS, "learned"])
    schema = f"id bigint, {counts}, base_sha256 string, spans string"
    return map_batches(keyed, run, schema).withColumnRenamed("id", id_col)
