"""Chat formatting: turns of typed parts to training text, with a loss mask, and back.

A turn is written as ``<|im_start|>role``, a line feed, its content, ``<|im_end|>`` and a line
feed. Control strings hold single bars. Every bar inside a text is doubled, so no text can pose as a
control string, not even two parts side by side, and reading back halves the bars again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: A line feed in a role, which would end the header.
ROLE_BREAK = "<|br|>"
#: A part of a message: text, or a reference to an image (pixels), an audio clip (seconds) or a document (pages).
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"


def escape(text: Column) -> Column:
    """Text that holds no control string; null counts as empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("|"), F.lit("||"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(text, F.lit("||"), F.lit("|"))


class PartVisitor:
    """Flattens one typed part: what stands in the text, and how many tokens an attachment expands to.

    Images take ``tile_tokens`` for each started tile of ``tile`` by ``tile`` pixels, audio and documents
    a rate per second and per page. Missing sizes count as the smallest attachment: one tile, second or page.
    """

    attachments = ("image", "audio", "document")

    def __init__(self, tile: int = 512, tile_tokens: int = 170, second_tokens: int = 25, page_tokens: int = 700):
        self.tile, self.tile_tokens = tile, tile_tokens
        self.second_tokens, self.page_tokens = second_tokens, page_tokens

    def content(self, part: Column) -> Column:
        """A placeholder for an attachment, else the escaped text; a part of an unknown type is text."""
        return F.when(part["type"].isin(*self.attachments), F.concat(F.lit("<|"), part["type"], F.lit("|>"))
                      ).otherwise(escape(part["text"]))

    def tokens(self, part: Column) -> Column:
        """Tokens the placeholder expands to; 0 for text."""
        least = lambda size: F.greatest(F.coalesce(size, F.lit(1)), F.lit(1))
        tiles = F.ceil(least(part["width"]) / self.tile) * F.ceil(least(part["height"]) / self.tile)
        return (F.when(part["type"] == "image", tiles * self.tile_tokens)
                .when(part["type"] == "audio", F.ceil(least(part["seconds"]) * self.second_tokens))
                .when(part["type"] == "document", least(part["pages"]) * self.page_tokens)
                .otherwise(0).cast("long"))


def text_part(text: Column) -> Column:
    """A message's plain text as its only part."""
    names = [field.split(":") for field in PART[7:-1].split(",")]
    return F.array(F.struct(*(F.lit("text").alias(n) if n == "type" else text.alias(n) if n == "text"
                              else F.lit(None).cast(kind).alias(n) for n, kind in names)))


def format_turns(turns: DataFrame, parts: Column, visitor: PartVisitor | None = None,
                 role: str = "role") -> DataFrame:
    """Add each turn's piece of the training text.

    A conversation's text is its ``formatted`` pieces in turn order, so no task ever holds a whole one.
    ``loss_start`` and ``loss_length`` (code points from 0, within the piece) mark what the model learns to say:
    the content of assistant turns; null elsewhere. ``attachments`` lists references in order with their
    expanded token counts. A null role is an empty one; a null list of parts is an empty content.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    head = F.concat(F.lit(START), F.replace(escape(F.col(role)), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    content = F.array_join(F.transform(parts, visitor.content), "")
    attached = F.transform(F.filter(parts, lambda p: p["type"].isin(*visitor.attachments)),
                           lambda p: F.struct(p["ref"].alias("ref"), visitor.tokens(p).alias("tokens")))
    learnt = F.col(role) == "assistant"
    return (turns.withColumn("_head", head).withColumn("_content", content)
            .withColumn("formatted", F.concat("_head", "_content", F.lit(END + "\n")))
            .withColumn("loss_start", F.when(learnt, F.char_length("_head")))
            .withColumn("loss_length", F.when(learnt, F.char_length("_content")))
            .withColumn("attachments", attached).drop("_head", "_content"))


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read role and text back from the formatted pieces, and from the mask what is learnt (null elsewhere)."""
    body = F.substring_index(F.col("formatted"), START, -1)
    role, text = F.substring_index(body, "\n", 1), F.substring(body, F.locate("\n", body) + 1, F.char_length(body))
    learnt = F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_length"))
    return (formatted.withColumn("read_role", unescape(F.replace(role, F.lit(ROLE_BREAK), F.lit("\n"))))
            .withColumn("read_text", unescape(F.substring_index(text, END, 1)))
            .withColumn("read_loss", unescape(learnt)))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest what can be read back from the output.

    ``conversations`` has conv_id, turn, role and text. Rows go by turn, nulls first, then by role and text;
    repeated rows are turns of their own. Each task reads its sorted rows as a stream and keeps one
    conversation's running digests, so a conversation may be as long as it likes.
    """
    turns = conversations.select("conv_id", "turn", "role", "text")
    read = read_turns(format_turns(turns, text_part(F.col("text"))))
    rows = (read.select("conv_id", "turn", "role", "text", "read_role", "read_text", "read_loss",
                        F.char_length("formatted").alias("n_chars"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "read_role", "read_text", "read_loss", "n_chars"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, now = [], None
        for batch in batches:
            for conv, role, text, loss, n_chars in batch.itertuples(index=False, name=None):
                conv = None if pd.isna(conv) else int(conv)
                if now is None or conv != now[0]:
                    done += [now] if now else []
                    now = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                now[1] += 1
                now[2].update(f"{role}\n{text}\n".encode())
                if isinstance(loss, str):
                    now[3] += len(loss)
                    now[4].update(loss.encode())
                now[5] += n_chars
            yield _digest_rows(done)
            done = []
        yield _digest_rows([now] if now else [])

    return rows.mapInPandas(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")


def _digest_rows(done: list[list]) -> pd.DataFrame:
    rows = [(conv, n, turns.hexdigest(), chars, loss.hexdigest(), size) for conv, n, turns, chars, loss, size in done]
    table = pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                        "formatted_chars"])
    return table.astype({"conv_id": "Int64"})
