import os
import random

import pytest

from dinehouse.llm.tokens import RankEncoder, load_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: odd characters, marks, spaces and special strings.
PIECES = ["The", "the ", " cat's", "\n", "\t ", "  ", " ", "\x1c", "é", "́", "Été",
          "ΣΣ", "İx", "12", "²", "Ⅳ", "!?", "_", "\U0001f600", "中文", "\x00",
          "<|endoftext|>", "क्ष", "...", "I'LL", " ", "​", "w" * 40]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_librarys(name):
    encoder = load_encoder(os.path.join(FOLDER, name))
    assert isinstance(encoder, RankEncoder)
    draw = random.Random(5)
    texts = ["", " ", "\n"] + ["".join(draw.choices(PIECES, k=draw.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        assert encoder.ids(text) == encoder.library.encode(text, add_special_tokens=False).ids, repr(text)
