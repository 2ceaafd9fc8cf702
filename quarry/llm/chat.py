"""Conversations as training samples: one rendered text, its tokens, and a mask of what to learn.

Each turn is rendered as ``<|turn|>role<|says|>text<|end|>``. The three marks
are tokens of their own; wherever a role or text contains ``<|``, a backslash
goes between the two characters, so marks cannot be forged and the original
can be read back. The whole conversation is encoded once, and the mask is
found by searching the tokens' offsets for the ends of the assistant's texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

TURN, SAYS, END = MARKS = ("<|turn|>", "<|says|>", "<|end|>")
LEARNED_ROLE = "assistant"
VOCABULARY = "byte_bpe_50k.json"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str = LEARNED_ROLE) -> tuple[str, list[int], list[int]]:
    """The conversation's text, and where the learned role's texts start and end in it."""
    pieces, at, starts, ends = [], 0, [], []
    for role, text in turns:
        head, body = TURN + escape(role) + SAYS, escape(text)
        if role == learned:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        pieces += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(pieces), starts, ends


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, _, text in (t.partition(SAYS) for t in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN))] if formatted else []


def token_mask(starts: np.ndarray, ends: np.ndarray, span_starts: list[int], span_ends: list[int]) -> np.ndarray:
    """Which tokens overlap one of the sorted spans, given the tokens' own offsets in order."""
    mask = np.zeros(len(starts), bool)
    first = np.searchsorted(ends, span_starts, side="right")
    last = np.searchsorted(starts, span_ends, side="left")
    for a, b in zip(first.tolist(), last.tolist(), strict=True):
        mask[a:b] = True
    return mask


def learned_text(formatted: str, starts: list[int], ends: list[int], mask: list[bool]) -> str:
    """The characters under the mask, unescaped; tokens that share a character count it once."""
    pieces, done = [], 0
    for start, end, on in zip(starts, ends, mask, strict=True):
        if on and end > done:
            new = max(start, done)
            if pieces and new == done:
                pieces[-1] += formatted[new:end]
            else:
                pieces.append(formatted[new:end])
            done = end
    return "".join(map(unescape, pieces))


def tokenizer_file(path: str | None = None) -> str:
    """``path`` as it is, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer whose only special strings are the template's marks and whose offsets include white space."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = False
    tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in MARKS])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


FORMATTED = "conv_id {}, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def format_conversations(turns: DataFrame, tokenizer_path: str | None = None, learned: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Columns: ``formatted`` text, ``token_ids``, the tokens' offsets in code
    points (``token_starts``, ``token_ends``) and ``loss_mask``, true for
    tokens of the learned role's texts. Turns go by number, equal numbers by
    role and text; null roles and texts are empty; rows without a ``conv_id``
    form one conversation. A conversation is one sample and must fit a task.
    """
    definition = Path(tokenizer_file(tokenizer_path)).read_text(encoding="utf-8")
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load_tokenizer(definition)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                rows = []
                for conversation in part.column("turns").to_pylist():
                    formatted, starts, ends = render([(t["role"], t["text"]) for t in conversation], learned)
                    tokens = tokenizer.encode(formatted, add_special_tokens=False)
                    offsets = np.array(tokens.offsets, np.int32).reshape(-1, 2)
                    mask = token_mask(offsets[:, 0], offsets[:, 1], starts, ends)
                    rows.append((formatted, tokens.ids, offsets[:, 0], offsets[:, 1], mask))
                kinds = [pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), *(pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds))],
                    names=["conv_id", "formatted", "token_ids", "token_starts", "token_ends", "loss_mask"])

    return gathered.mapInArrow(encode, FORMATTED.format(turns.schema["conv_id"].dataType.simpleString()))


def conversation_digests(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Formats every conversation and reads turns and learned text back from the result, as counts and digests."""
    formatted = format_conversations(turns, tokenizer_path)

    @F.arrow_udf("struct<n_turns:bigint,turns_sha256:string,loss_chars:bigint,loss_sha256:string,formatted_chars:bigint>")
    def digest(texts: pa.Array, starts: pa.Array, ends: pa.Array, masks: pa.Array) -> pa.Array:
        out = []
        for text, s, e, m in zip(*(c.to_pylist() for c in (texts, starts, ends, masks)), strict=True):
            told, learned = read_back(text), learned_text(text, s, e, m)
            out.append({"n_turns": len(told), "turns_sha256": sha256("".join(f"{r}\n{t}\n" for r, t in told).encode()).hexdigest(),
                        "loss_chars": len(learned), "loss_sha256": sha256(learned.encode()).hexdigest(), "formatted_chars": len(text)})
        return pa.array(out, pa.struct([(n, pa.string() if n.endswith("256") else pa.int64()) for n in (
            "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")]))

    return formatted.select("conv_id", digest("formatted", "token_starts", "token_ends", "loss_mask").alias("d")).select("conv_id", "d.*")
