r"""Conversations as training text, with the parts a model is to learn marked.

Each turn becomes ``### role: text</turn>``.  The characters that could pass for
such marks (``#``, ``<`` and the backslash; in roles also ``:``) get a backslash in
front wherever a conversation itself has them, so what a user types never opens or
closes a turn and the original texts can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lfsurvey.llm.templates import compile_template

TURNS = ("{% for turn in turns %}### {{ turn.role | label }}: "
         "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
         "{% else %}{{ turn.text | escape }}{% endif %}</turn>\n{% endfor %}")
FILTERS = {"escape": lambda s: re.sub(r"([\\#<])", r"\\\1", s), "label": lambda s: re.sub(r"([\\#<:])", r"\\\1", s)}
TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<])*)</turn>\n", re.S)


def plain(text: str) -> str:
    """Undo the escapes of a formatted text."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(plain(m[1]), plain(m[2])) for m in TURN.finditer(formatted)]


def format_conversations(rows: DataFrame, template: str = TURNS) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text and ``loss``, the (start, end) code points to learn.

    ``rows`` has one turn per row (``conv_id``, ``turn``, ``role``, ``text``).  Turns
    are taken by number, those without one first, ties by role and text; repeated
    rows stay.  Null roles and texts count as empty, rows without a ``conv_id``
    form a conversation of their own.  A task holds one conversation at a time.
    """
    def run(batches):
        render = compile_template(template, FILTERS)
        rows = ((r["conv_id"], r) for b in batches for r in b.to_pylist())
        ids, texts, spans = [], [], []

        def packed():
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["conv_id", "formatted", "loss"])

        for conv, turns in groupby(rows, key=lambda r: r[0]):
            pieces = render(turns=(t for _, t in turns))
            at, loss = 0, []
            for text, learn in pieces:
                if learn:
                    loss.append({"start": at, "end": at + len(text)})
                at += len(text)
            ids.append(conv)
            texts.append("".join(t for t, _ in pieces))
            spans.append(loss)
            if len(ids) >= 1000:
                yield packed()
                ids, texts, spans = [], [], []
        if ids:
            yield packed()

    turns = rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text") \
        .mapInArrow(run, "conv_id long, formatted string, loss array<struct<start:bigint,end:bigint>>")


def digests(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as counts and SHA-256 digests.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_sha256`` the texts to learn, one after another.
    """
    def run(batches):
        for batch in batches:
            out = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                turns = read_turns(text)
                learned = "".join(plain(text[s["start"]:s["end"]]) for s in loss)
                out.append({"conv_id": conv, "n_turns": len(turns),
                            "turns_sha256": _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                            "loss_chars": len(learned), "loss_sha256": _sha256(learned), "formatted_chars": len(text)})
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=DIGESTS)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
