"""Chat formatting with token masks that line up with the text.

A conversation is rendered as one string, ``<|turn|>role<|text|>text<|end|>`` per
turn, and encoded once. The tokenizer reports which characters each token covers;
the tokens of a turn are found by binary search for the turn's span, so the loss
mask follows from the text that was really encoded. Control strings inside roles
and texts are escaped, and can be restored.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from threadscope.llm.byte_pairs import decode_bytes
from threadscope.llm.tokenization import one_thread

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_BATCH_CHARS, _BATCH_ROWS = 1 << 20, 1 << 9
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: Column) -> Column:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|``, ..., so that
    no control string is left and each form has its own way back."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def chat_vocabulary(vocabulary: str) -> str:
    """The vocabulary file with the template's control tokens after its last id."""
    content = json.loads(vocabulary)
    known = {t["content"] for t in content["added_tokens"]}
    following = 1 + max([*content["model"]["vocab"].values(), *(t["id"] for t in content["added_tokens"])])
    content["added_tokens"] += [
        {"id": following + i, "content": word, "single_word": False, "lstrip": False, "rstrip": False,
         "normalized": False, "special": True}
        for i, word in enumerate(w for w in (TURN, TEXT, END) if w not in known)]
    return json.dumps(content)


@functools.lru_cache(maxsize=2)
def _tokenizer(vocabulary: str):
    from tokenizers import Tokenizer

    one_thread()
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _batches(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts that together stay near a fixed size."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= _BATCH_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def covered_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Flags of the tokens that touch any of the character ``spans``; both lists
    are in text order."""
    flags = np.zeros(len(offsets), bool)
    for start, end in spans:
        first = np.searchsorted(offsets[:, 1], start, "right")
        flags[first:np.searchsorted(offsets[:, 0], end, "left")] = end > start
    return flags


def format_conversations(turns: DataFrame, vocabulary: str, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` (the rendered text),
    ``ids`` and ``loss`` (whether each token belongs to a text of ``loss_role``).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow their
    number, ties their role and text; repeated rows are turns like any other. Null
    roles and texts are empty. A row without a ``conv_id`` is a conversation of its
    own. A conversation is one value and has to fit into memory.
    """
    words = chat_vocabulary(vocabulary)

    @F.arrow_udf("ids array<int>, loss array<boolean>")
    def encode(column: pa.Array) -> pa.Array:
        ids, loss = [], []
        for texts in _batches(column.to_pylist()):
            for text, encoding in zip(texts, _tokenizer(words).encode_batch(texts, add_special_tokens=False),
                                      strict=True):
                spans = [m.span(2) for m in _TURN.finditer(text) if unescape(m[1]) == loss_role]
                offsets = np.fromiter(itertools.chain.from_iterable(encoding.offsets), np.int64).reshape(-1, 2)
                ids.append(np.array(encoding.ids, np.int32))
                loss.append(covered_tokens(offsets, spans))
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))], ["ids", "loss"])

    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    rendered = F.array_join(F.transform("_turns", lambda t: F.concat(
        F.lit(TURN), escape(t["role"]), F.lit(TEXT), escape(t["text"]), F.lit(END))), "")
    return (turns.select("conv_id", "turn", "role", "text", alone.alias("_alone"))
            .groupBy("conv_id", "_alone")
            .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("_turns"))
            .select("conv_id", rendered.alias("formatted"))
            .withColumn("_encoded", encode("formatted"))
            .select("conv_id", "formatted", "_encoded.ids", "_encoded.loss"))


def read_back(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """What a trainer would see, recovered from ``ids`` and ``loss`` alone:
    ``turns`` (role and text) and ``loss_text``, without escapes."""
    words = chat_vocabulary(vocabulary)

    @F.arrow_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def read(ids: pa.Array, loss: pa.Array) -> pa.Array:
        turns, texts = [], []
        for first in range(0, len(ids), _BATCH_ROWS):
            part, mask = ids.slice(first, _BATCH_ROWS), loss.slice(first, _BATCH_ROWS).flatten()
            # All tokens are decoded at once; every text is a piece of those bytes.
            data, ends = decode_bytes(part.flatten().to_numpy(), words)
            bounds = np.append(0, np.cumsum(part.value_lengths().fill_null(0).to_numpy()))
            under = mask.to_numpy(zero_copy_only=False)
            change = np.flatnonzero(under[1:] != under[:-1]) + 1
            cuts = np.union1d(bounds, change)
            opens = cuts[:-1][under[cuts[:-1]]] if len(under) else cuts[:0]
            closes = cuts[np.searchsorted(cuts, opens, "right")]
            runs = np.searchsorted(opens, bounds)
            spoken = [unescape(data[a:b].decode("utf-8", "replace"))
                      for a, b in zip(ends[opens].tolist(), ends[closes].tolist(), strict=True)]
            for a, b, i, j in zip(ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist(), runs[:-1], runs[1:], strict=True):
                turns.append([{"role": unescape(m[1]), "text": unescape(m[2])}
                              for m in _TURN.finditer(data[a:b].decode("utf-8", "replace"))])
                texts.append("".join(spoken[i:j]))
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.StructArray.from_arrays([pa.array(turns, kind), pa.array(texts, pa.string())],
                                          ["turns", "loss_text"])

    return formatted.withColumn("_read", read("ids", "loss")).select("*", "_read.turns", "_read.loss_text").drop("_read")


def conversation_digests(turns: DataFrame, vocabulary: str) -> DataFrame:
    """Format all conversations and describe each from its tokens and mask:
    number and digest of its turns, length and digest of the text under the loss
    mask, and length of the rendered text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_conversations(turns, vocabulary), vocabulary).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
