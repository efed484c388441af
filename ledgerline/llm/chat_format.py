"""Chat formatting at the level of tokens.

Each turn becomes ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Role and text are encoded apart, so no token spans a border, and the two control
strings are spliced in as reserved ids above the vocabulary: text can never produce them.
Running sums of the segments' lengths give the token range of the text, which is the loss
mask of assistant turns.

Control strings inside a text are escaped as well, so that the formatted string is as
unambiguous as its ids: ``<|`` is written ``<\\|``, and every backslash already between the
two characters is kept, so escaping can be undone exactly. Roles escape line breaks too.

Defined cases: a null role or text is empty; repeated rows are turns of their own; turns
with equal numbers follow the order of their ids, null numbers come first; an empty table
gives no turns. A conversation may be of any length: turns are encoded where they lie, and
reading back streams over them in order without holding the conversation.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, functions as F

from ledgerline.llm.byte_bpe import SPLIT_PATTERN

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Break up every control string in the text."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Escape a role, which must also stay on one line."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    """Undo ``escape_role``."""
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


#: White space from this length on is split off before encoding: the library's own splitting fails on very long runs.
LONG_BLANK = re.compile(r"\s{1000}")


@dataclass
class ChatTemplate:
    """A vocabulary of byte tokens, with two reserved ids above it."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        self.start = max(self.ranks.values()) + 1
        self.end = self.start + 1

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("chat", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks,
                                 special_tokens={START: self.start, END: self.end})

    def encoder(self) -> Callable[[str], list[int]]:
        """Encodes texts of any length."""
        usual = self.encoding().encode_ordinary
        # takes each part that the split pattern finds as a whole
        whole = tiktoken.Encoding("parts", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={}).encode_ordinary
        parts = regex.compile(SPLIT_PATTERN).findall
        return lambda text: [i for part in parts(text) for i in whole(part)] if LONG_BLANK.search(text) else usual(text)


def read_template(ranks_path: str) -> ChatTemplate:
    """Build the template from a file of base64 tokens and ranks."""
    with open(ranks_path, "rb") as lines:
        return ChatTemplate({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def format_turns(turns: DataFrame, template: ChatTemplate, conv_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format every turn: ``conv_col``, ``turn_col``, ``input_ids`` and ``loss_mask``."""
    shared = turns.sparkSession.sparkContext.broadcast(template.ranks)

    def assemble(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ChatTemplate(shared.value)
        encode = own.encoder()
        line = encode("\n")
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows, ids, masks = batch.slice(first, 1000), [], []
                for role, text in zip(rows.column("role").to_pylist(), rows.column("text").to_pylist()):
                    segments = [[own.start], encode(f"{escape_role(role or '')}\n"), encode(escape(text or "")), [own.end], line]
                    ends = np.cumsum([len(s) for s in segments])
                    mask = np.zeros(ends[-1], bool)
                    mask[ends[1]:ends[2]] = role == LEARNED_ROLE
                    ids.append([i for s in segments for i in s])
                    masks.append(mask)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("conv"), rows.column("turn"), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(masks, pa.list_(pa.bool_()))], ["conv", "turn", "input_ids", "loss_mask"])

    kinds = [turns.schema[c].dataType.simpleString() for c in (conv_col, turn_col)]
    return turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).cast("string").alias("role"),
        F.col(text_col).cast("string").alias("text"),
    ).mapInArrow(assemble, f"conv {kinds[0]}, turn {kinds[1]}, input_ids array<int>, loss_mask array<boolean>",
                 ).withColumnsRenamed({"conv": conv_col, "turn": turn_col})


class Digest:
    """What one conversation reads back to, turn by turn."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, learned: str) -> None:
        role, _, content = text.removeprefix(START).removesuffix(f"{END}\n").partition("\n")
        learned = unescape(learned)
        self.turns, self.chars, self.loss_chars = self.turns + 1, self.chars + len(text), self.loss_chars + len(learned)
        self.all.update(f"{unescape_role(role)}\n{unescape(content)}\n".encode())
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_back(formatted: DataFrame, template: ChatTemplate, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Decode formatted turns in order and digest each conversation.

    Returns ``conv_col``, ``n_turns``, ``turns_sha256`` (of role, line break, text and line
    break per turn), ``loss_chars`` and ``loss_sha256`` (of the text under the loss mask) and
    ``formatted_chars``.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(template.ranks)
    kind = formatted.schema[conv_col].dataType.simpleString()
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = ChatTemplate(shared.value).encoding().decode
        conv, own, done, type_ = None, None, [], None

        def result() -> pa.RecordBatch:
            columns = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(columns[0], type_), *map(pa.array, columns[1:])], names)

        for batch in batches:
            type_ = batch.column("conv").type
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                for key, ids, mask in zip(*(rows.column(c).to_pylist() for c in ("conv", "input_ids", "loss_mask"))):
                    if own is None or key != conv:
                        if own:
                            done.append((conv, *own.row()))
                        conv, own = key, Digest()
                    own.add(decode(ids), decode([i for i, m in zip(ids, mask) if m]))
                if done:
                    yield result()
        if own:
            done.append((conv, *own.row()))
            yield result()

    return (
        formatted.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), "input_ids", "loss_mask")
        .repartition("conv").sortWithinPartitions("conv", "turn", "input_ids").drop("turn")
        .mapInArrow(digest, f"conv {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
        .withColumnRenamed("conv", conv_col))
