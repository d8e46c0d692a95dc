import json

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers, trainers

from kurate.llm import bpe

ODD = [
    None, "", " \n ", "Σίσυφος ΣΑΣ İstanbul ß", "a\x1cb \x1f", "<|endoftext|> x<|startoftext|>Y <z>", "don't WE'LL it's 123 ½ Ⅷ",
    "é ​ x\xa0y\u0085z", "日本語テキスト 😀👍🏽", "a" * 5000, "ab" * 3000, "!" * 700, "hello" * 900, "the  cat",
]


def ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_equals_the_library(documents, word_vocabulary):
    library = Tokenizer.from_file(word_vocabulary)
    rows = bpe.with_decoded_text(bpe.with_tokens(documents(ODD), "word_bpe_49k.json"), "word_bpe_49k.json").orderBy("doc_id").collect()
    for text, row in zip(ODD, rows):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids(row.token_ids) == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="abc", min_size=1, max_size=12), min_size=3, max_size=30), st.text(alphabet="abc", max_size=400))
def test_lookahead_suffices_for_any_merge_list(tmp_path_factory, corpus, text):
    """Merge lists are learned here from random words only to test the encoder on many."""
    library = Tokenizer(models.BPE(end_of_word_suffix="</w>"))
    library.pre_tokenizer = pre_tokenizers.Whitespace()
    shown = bpe.byte_symbols()
    alphabet = [c for c in shown] + [c + "</w>" for c in shown]
    trainer = trainers.BpeTrainer(vocab_size=600, end_of_word_suffix="</w>", initial_alphabet=shown, show_progress=False)
    library.train_from_iterator([" ".join(corpus)] * 3, trainer)
    spec = json.loads(library.to_str())
    for entry in alphabet:
        spec["model"]["vocab"].setdefault(entry, len(spec["model"]["vocab"]))
    path = tmp_path_factory.mktemp("vocabulary") / "vocabulary.json"
    path.write_text(json.dumps(spec))
    encoder, library = bpe.Encoder(str(path)), Tokenizer.from_file(str(path))
    encoder.window = encoder.lookahead + int(encoder.sizes.max())  # the least that always advances
    assert [ids(x) for x in encoder.encode([text])] == [library.encode(text).ids]


def test_every_character_splits_like_the_library(word_vocabulary):
    points = [c for c in range(0x80, 0x323B0) if not 0xD800 <= c < 0xE000]
    texts = [f"ab{chr(c)}cd1{chr(c)}{chr(c)}" for c in points]
    expected = Tokenizer.from_file(word_vocabulary).encode_batch(texts, add_special_tokens=False)
    found = bpe.Encoder(word_vocabulary).encode(texts)
    assert [hex(c) for c, a, b in zip(points, found, expected) if ids(a) != b.ids] == []


def test_empty_table(empty_documents):
    assert bpe.with_tokens(empty_documents, "word_bpe_49k.json").count() == 0
