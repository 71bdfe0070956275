"""Chat conversations as training text with a loss mask over the assistant's words.

A conversation is rendered whole and encoded once.  Every role and text stands
between control strings that are single tokens, so no token reaches across
their edges; the mask is the set of tokens whose offsets meet an assistant
text, found by binary search.  Texts that contain a control string are escaped
by a backslash after ``<``, which reading takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_RENDERED_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

FORMATTED = "conv_id long, formatted string, token_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start:int,end:int>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], trained_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one string, and the spans of the trained role's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == trained_role and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _RENDERED_TURN.findall(formatted)]


def mask_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens meet a span, and the characters those tokens cover per span."""
    mask, covered = np.zeros(len(offsets), bool), []
    if not spans:
        return mask, covered
    starts, ends = np.array(spans).T
    first = np.searchsorted(offsets[:, 1], starts, "right")
    last = np.searchsorted(offsets[:, 0], ends, "left")
    for a, b in zip(first, last, strict=True):
        mask[a:b] = True
        covered.append((int(offsets[a, 0]), int(offsets[b - 1, 1])))
    return mask, covered


def _tokenizer(definition: str):
    from tokenizers import AddedToken, Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(t, normalized=False, special=True) for t in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer_path: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conv_id: the rendered string, its token ids, the loss mask over
    the tokens, and the character spans under the mask.

    Turns stand in the order of ``turn``, null first, ties by role and text; a
    repeated row is a turn of its own.  Null roles and texts are empty.  Rows
    without a conv_id form one conversation.  The tokenizer is a byte-level BPE
    definition of the ``tokenizers`` library.
    """
    spark: SparkSession = conversations.sparkSession
    content = spark.read.format("binaryFile").load(tokenizer_path).select("content").head()[0]
    definition = spark.sparkContext.broadcast(bytes(content).decode())
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())),
                            ("loss_mask", pa.list_(pa.bool_())),
                            ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = []
                for row in batch.slice(at, 200).to_pylist():
                    text, spans = render([(t["role"], t["text"]) for t in row["turns"]], trained_role)
                    encoded = tokenizer.encode(text, add_special_tokens=False)
                    mask, covered = mask_tokens(np.array(encoded.offsets).reshape(-1, 2), spans)
                    rows.append({"conv_id": row["conv_id"], "formatted": text, "token_ids": encoded.ids, "loss_mask": mask.tolist(),
                                 "loss_spans": [{"start": a, "end": b} for a, b in covered]})
                yield pa.RecordBatch.from_pylist(rows, schema)

    return whole.mapInArrow(formatted, FORMATTED)


def summarise(formatted: DataFrame) -> DataFrame:
    """Digests read back from formatted conversations: turns, and the text under the mask."""
    import hashlib

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                loss = "".join(unescape(row["formatted"][s["start"]:s["end"]]) for s in row["loss_spans"])
                out.append((row["conv_id"], len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(row["formatted"])))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(types)], names)

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
