"""Conversations with typed content parts as training texts with a loss mask.

A turn's content is a list of parts: text, images, audio and documents. A
visitor flattens them in order: text is escaped, everything else becomes a
placeholder, with a reference to the attachment and the number of tokens that
the placeholder will expand to. A template marks where turns begin and end.

Control strings inside texts are escaped by a backslash after their first
character, and those that look escaped already get one more, so reading back
gives every text unchanged.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dossier.llm.tables import python_on_executors, stored

BEGIN, END = "<|im_start|>", "<|im_end|>"
TRAINED = "assistant"

# What tokenizers and templates may take for control: markers between <| and |>,
# sentence marks, and instruction marks.
CONTROL = r"(\|[A-Za-z0-9_]+\|>|/?s>|/?INST\]|</?SYS>>)"
PLAIN = re.compile(r"([<\[])(\\*)" + CONTROL)
ESCAPED = re.compile(r"([<\[])\\(\\*)" + CONTROL)

IMAGE_PATCH = 28  # pixels of a token's side
AUDIO_RATE = 25  # tokens a second
PAGE_TOKENS = 256

PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
ATTACHMENT = "struct<type: string, ref: string, tokens: long>"


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn.

    Neighbouring texts are escaped as one, since a control string can begin in one and end in the next.
    """

    text: list[str] = field(default_factory=list)
    waiting: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> None:
        self.waiting.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        sides = (part["width"] or IMAGE_PATCH, part["height"] or IMAGE_PATCH)
        self.attach(part, math.prod(-(-side // IMAGE_PATCH) for side in sides))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, math.ceil((part["seconds"] or 0) * AUDIO_RATE))

    def visit_document(self, part: dict) -> None:
        self.attach(part, (part["pages"] or 1) * PAGE_TOKENS)

    def visit_unknown(self, part: dict) -> None:
        raise ValueError(f"unknown type of content part: {part['type']}")

    def end_text(self) -> None:
        self.text.append(escape("".join(self.waiting)))
        self.waiting.clear()

    def attach(self, part: dict, tokens: int) -> None:
        self.end_text()
        self.text.append(f"<|{part['type']}|>")
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": tokens})


def text_part(text: str = "text") -> F.Column:
    """A column of texts as content parts: one text part each."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text")).cast(
        "struct<type: string, text: string>"
    ))


def flattened(turns: DataFrame) -> DataFrame:
    """``turns`` with the text and attachments of their ``parts``."""
    python_on_executors(turns.sparkSession)
    names = ("type", "text", "ref", "width", "height", "seconds", "pages")

    @F.arrow_udf(f"struct<text: string, attachments: array<{ATTACHMENT}>>")
    def flatten(column: pa.Array) -> pa.Array:
        texts, attachments = [], []
        for parts in column.to_pylist():
            visitor = PartVisitor()
            for part in parts or []:
                visitor.visit(dict.fromkeys(names) | (part or {}))
            visitor.end_text()
            texts.append("".join(visitor.text))
            attachments.append(visitor.attachments)
        kind = pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(texts, pa.string()), pa.array(attachments, pa.list_(kind))], names=["text", "attachments"]
        )

    return turns.withColumn("flat", flatten("parts"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss`` and ``attachments``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (a list of
    structs with ``type`` and any of ``text``, ``ref``, ``width``, ``height``,
    ``seconds`` and ``pages``). ``loss`` lists the spans of ``formatted``, in
    code points, that hold the assistant's texts. ``attachments`` are in the
    order of their placeholders.

    Turns go by ``turn``, then role and text; NULL comes first. Repeated turns
    are all kept. NULL roles and texts are empty ones, and rows without a
    ``conv_id`` are one conversation. Other columns are ignored.
    """
    begin, end, trained = BEGIN, END, TRAINED

    @F.arrow_udf("struct<formatted: string, loss: array<struct<start: long, end: long>>>")
    def assemble(conversations: pa.Array) -> pa.Array:
        formatted, loss = [], []
        for conversation in conversations.to_pylist():
            parts, spans, at = [], [], 0
            for turn in conversation:
                head = begin + escape(turn["role"].replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
                if turn["role"] == trained:
                    spans.append({"start": at + len(head), "end": at + len(head) + len(turn["text"])})
                parts += [head, turn["text"], end, "\n"]
                at += len(head) + len(turn["text"]) + len(end) + 1
            formatted.append("".join(parts))
            loss.append(spans)
        kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(formatted, pa.string()), pa.array(loss, pa.list_(kind))], names=["formatted", "loss"]
        )

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), "flat.text", "flat.attachments")
    whole = flattened(turns).groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    texts = F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    return whole.withColumn("out", assemble(texts)).select(
        "conv_id", "out.formatted", "out.loss", F.flatten("turns.attachments").alias("attachments")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """The turns of formatted conversations, ``turns``, and the text under their loss mask, ``trained``."""
    begin, end = BEGIN, END

    @F.arrow_udf("struct<turns: array<struct<role: string, text: string>>, trained: string>")
    def parse(texts: pa.Array, masks: pa.Array) -> pa.Array:
        turns, trained = [], []
        for text, spans in zip(texts.to_pylist(), masks.to_pylist()):
            found = []
            for turn in text.split(begin)[1:]:
                role, _, rest = turn.partition("\n")
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
                found.append({"role": role, "text": unescape(rest[: rest.rindex(end)])})
            turns.append(found)
            trained.append("".join(unescape(text[s["start"] : s["end"]]) for s in spans))
        kind = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.StructArray.from_arrays(
            [pa.array(turns, pa.list_(kind)), pa.array(trained, pa.string())], names=["turns", "trained"]
        )

    return formatted.withColumn("back", parse("formatted", "loss")).select(*formatted.columns, "back.*")


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Sizes and checksums of conversations of plain texts, read back from their stored formatted form."""
    back = read_back(stored(format_conversations(conversations.withColumn("parts", text_part())), "formatted"))
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
