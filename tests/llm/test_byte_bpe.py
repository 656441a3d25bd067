"""Token ids against the public tokenizer library, and exact round trips."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from ledgerlens.llm.byte_bpe import WORD_PATTERN, BytePairEncoder, default_vocabulary, document_tokens

#: Made-up texts with odd spaces, numbers, scripts, control strings and long runs.
TEXTS = [
    None, "", " ", "\n\n \t x", "It's we'll they'd I'M", "a  b   c  d e\x1cf\x85g", "x² ½ ٣٤ Ⅷ 12,345.678", "naïve café ÑANDÚ ß",
    "日本語のテキスト 한국어 العربية हिन्दी", "<|endoftext|> <|im_end|>", "_under_score __x__ a_b", "🙂🙃👩‍👩‍👧 é", "a" * 5000,
    "ab" * 3000 + "!?" * 500, " " * 3000 + "x", "\u0000\u0001�", "ªº·ĳǅ ʰ ɐ", "1a2b3c", "'S 'T 's't",
]


@pytest.fixture(scope="module")
def encoder():
    with open(default_vocabulary(), "rb") as lines:
        return BytePairEncoder(lines.read())


def test_ids_equal_the_library(encoder):
    library = tiktoken.Encoding("own", pat_str=WORD_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    pick = random.Random(3)
    letters = "abcdefghéñ  \n.,'123_²日🙂"
    texts = TEXTS + ["".join(pick.choice(letters) for _ in range(pick.randint(1, 300))) for _ in range(500)]
    for text in texts:
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text or ""), repr(text)[:80]
        assert encoder.decode(ids) == (text or "").encode()


def test_documents(spark, tmp_path, encoder):
    """The query gives each row's count and digests; null and empty texts have no tokens."""
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for row in document_tokens(spark, str(tmp_path)).collect():
        text = TEXTS[row["doc_id"]]
        ids = encoder.encode(text)
        assert tuple(row)[1:] == (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                                  hashlib.sha256((text or "").encode()).hexdigest())
