import os
import random

import pytest

from gridcast.llm.token_counts import Encoder, count_tokens


@pytest.fixture(scope="module")
def model_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("no tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_spliced_chunks_have_the_whole_texts_tokens(model_file):
    draw = random.Random(3)
    # made-up texts: few characters so that merges run on, white space, characters outside the vocabulary
    alphabets = ["ab", "a", " ", "in th", "0123 ,\n", "日本語の 🙂𝒳", "▁ _x", "étranger, où l'été ", "ABC<s></s>\t\x00"]
    splits = 0
    for chunk, overlap in ((5, 1), (16, 2), (64, 8)):
        encoder = Encoder(model_file, chunk, overlap)
        for _ in range(150):
            text = "".join(draw.choice(draw.choice(alphabets)) * draw.choice((1, 1, 1, 9)) for _ in range(draw.randrange(300)))
            if draw.random() < 0.3:
                text = draw.choice(alphabets)[0] * draw.randrange(400)
            splits += len(text) > chunk
            assert encoder.count(text) == len(encoder.model.encode(text)), (text, chunk)
    assert splits > 200


def test_widens_where_chunks_are_out_of_step(model_file):
    encoder = Encoder(model_file, 1000, 3)
    starts = []
    tokens = encoder.tokens
    encoder.tokens = lambda text, start, end: starts.append(start) or tokens(text, start, end)
    text = "=" * 5001
    assert encoder.count(text) == len(encoder.model.encode(text))
    assert len(starts) > 6  # more calls than chunks


def test_counts_every_row(spark, documents, model_file):
    long = "Some words, 17 of them. " * 20_000
    docs = documents([None, "", "one two", (7, long), (7, long), (None, "x"), (8, "é日\n")], extra=("n_tokens", "n_bytes"))
    got = sorted(tuple(r) for r in count_tokens(docs, model_file).na.fill(-1).collect())
    whole = Encoder(model_file).model
    texts = {-1: "x", 0: "", 1: "", 2: "one two", 7: long, 8: "é日\n"}
    assert got == sorted((i, len(texts[i].encode()), len(whole.encode(texts[i]))) for i in (-1, 0, 1, 2, 7, 7, 8))
    assert count_tokens(docs.limit(0), model_file).count() == 0
