"""Conversations as training text with a loss mask, and back again."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.llm.tables import whole_groups
from scoreline.llm.templates import compile_template
from scoreline.session import ship_package

CHAT_TEMPLATE = (
    "{% for turn in turns %}"
    "<|start|>{{ turn.role|escape }}<|text|>"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text|escape }}{% endgeneration %}"
    "{% else %}{{ turn.text|escape }}{% endif %}"
    "<|end|>\n"
    "{% endfor %}"
)

# Strings that this or other chat formats give a meaning.
CONTROL_STRINGS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_CONTROL = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL_STRINGS))
_TURN = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break every control string with a backslash; backslashes are doubled."""
    return _CONTROL.sub(lambda match: match[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """What ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_starts, loss_ends``.

    ``turns`` needs ``conv_id, turn, role, text``; further columns are ignored.
    Turns follow by number, equal numbers by role and text, and none is left
    out.  A null role or text counts as empty; turns without a conversation id
    belong to none and are dropped.  The loss spans are character positions.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, {"escape": escape})
        for table, cuts in whole_groups(batches, ["conv_id"]):
            roles, texts = table["role"].to_pylist(), table["text"].to_pylist()
            messages = [{"role": role or "", "text": text or ""} for role, text in zip(roles, texts)]
            done = [render({"turns": messages[a:b]}) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    table["conv_id"].take(pa.array(cuts[:-1])).combine_chunks().cast(pa.int64()),
                    pa.array([out.text for out in done], pa.string()),
                    pa.array([[start for start, _ in out.spans] for out in done], pa.list_(pa.int64())),
                    pa.array([[end for _, end in out.spans] for out in done], pa.list_(pa.int64())),
                ],
                ["conv_id", "formatted", "loss_starts", "loss_ends"],
            )

    return (
        turns.filter("conv_id is not null")
        .select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(run, "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>")
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of the turns and the learned text, read back from the formatted text."""
    ship_package(formatted.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                learned = "".join(unescape(text[a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"]))
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((row["conv_id"], len(turns), _sha256(whole), len(learned), _sha256(learned), len(text)))
            columns = list(zip(*rows)) or [()] * 6
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return formatted.mapInArrow(
        run,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
