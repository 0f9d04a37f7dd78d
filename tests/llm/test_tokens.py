"""Ids from remembered parts equal the tokenizer's own ids of the whole text."""

import random

import pyarrow as pa
from tokenizers import Tokenizer

from relaykit.llm import tokens

ODD = [
    None, "", " ", "it's I'll we've 's", "a,b ,. 'S don't.", "ÀÉ ÿŒ ßtraße İstanbul ǅ", "é ẖH̱ ́x",
    "x y z\u0085w \x1c\x1d", "<|endoftext|> a<|endoftext|>b <|ENDOFTEXT|>", "1234 4½ ²", "日本語 テスト", "🙂🙂 !?…",
    "word" * 3000, "؀‍ a\x0bb\x0cc", "### token = \"ab12\" $$$ %%%&&&", "ñ×÷ªº µ", "Σας ΟΔΟΣ",
]


def check(texts, encoder):
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[bounds[i]:bounds[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, text


def test_equal_to_the_tokenizer(monkeypatch):
    encoder = tokens.TextEncoder(tokens.default_tokenizer())
    check(ODD, encoder)
    rng = random.Random(3)
    signs = "aAbBzZéÉßñ'’.,!<|>-_ \t\n019́ª"
    check(["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)], encoder)
    monkeypatch.setattr(tokens, "MOST_KNOWN", 10)
    check(ODD, encoder)
    check(ODD[::-1], encoder)


def test_appended_ids():
    encoder = tokens.TextEncoder(tokens.default_tokenizer())
    ids, bounds = tokens.append_to_each(*encoder.encode(pa.array(["the", None, "of the"])), 7)
    assert [ids[a:b].tolist()[-1] for a, b in zip(bounds, bounds[1:])] == [7, 7, 7]
    assert bounds.tolist() == [0, 2, 3, 6]
