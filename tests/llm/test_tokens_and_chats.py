"""Token files, byte-level tokens and chat formatting: exact round trips over rows made up for these tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from rillet.llm import bytetokens, chat, tokenfiles

FOLDER = os.environ["TOKENIZER_DIR"]
WORD_TOKENIZER = os.path.join(FOLDER, "word_bpe_49k.json")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
TEXTS = ["Hello, World! It's 42.", None, "", " ", "a  b\n\n\tc  ", "naïve café — 東京タワー 🎉🎉", "<|endoftext|> x", "''s 're'LL",
         "ab" * 2000, "x  y　 z", "Ünï 12ab34 !?.,", "the " * 30_000, "é İ", "1² × ÷"]


@pytest.mark.parametrize("top", [1, 7, 200, 49_408, 2 ** 32])
def test_packed_blocks_give_back_every_id(top):
    rng = np.random.default_rng(top)
    ids = rng.integers(0, top, 10_000, dtype=np.uint64).astype(np.uint32)
    ids[::97] = top - 1
    raw = tokenfiles.pack_ids(ids)
    assert (tokenfiles.unpack_ids(raw) == ids).all()
    assert (tokenfiles.unpack_ids(raw, 4000, 8500) == ids[4000:8500]).all()
    assert len(tokenfiles.unpack_ids(tokenfiles.pack_ids(ids[:0]))) == 0


def test_token_files_hold_all_documents_in_order(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    tokenizer.encode_special_tokens = True
    rows = [(i * 7, t, 0) for i, t in enumerate(TEXTS)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(5)
    want, start = [], 0
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, tokenfiles.store_tokens(table, WORD_TOKENIZER).collect())) == want
    assert tokenfiles.store_tokens(table.limit(0), WORD_TOKENIZER).count() == 0
    odd = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted(r.start for r in tokenfiles.store_tokens(odd, WORD_TOKENIZER).collect()) == [0, 2, 4]


def test_byte_tokens_equal_the_public_encoder(spark):
    import tiktoken

    ranks = bytetokens.read_ranks(RANKS)
    plain = tiktoken.Encoding("own", pat_str=bytetokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(None, "x", 1)], "doc_id long, text string, ids int")
    encoded = bytetokens.encode_texts(rows, RANKS)
    for r in bytetokens.decode_ids(encoded, RANKS).collect():
        text = "x" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text), text[:50]
        assert bytes(r.decoded) == text.encode()
    assert bytetokens.round_trip(rows.limit(0), RANKS).count() == 0


def test_a_long_text_is_decoded_in_parts(monkeypatch):
    monkeypatch.setattr(bytetokens, "TOKENS_PER_QUERY", 7)
    tokenizer = bytetokens.byte_tokenizer(RANKS)
    texts = [b"", "naïve café 東京 ".encode() * 9, b"x", b""]
    encoded = [tokenizer.encode_pieces([t])[1] if t else np.zeros(0, np.int32) for t in texts]
    assert tokenizer.decode(np.concatenate(encoded), np.cumsum([0, *map(len, encoded)])) == texts


def test_long_words_merge_as_short_ones_do():
    tokenizer = bytetokens.byte_tokenizer(RANKS)
    rng = random.Random(3)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 60))).encode() for _ in range(200)]
    length, ids = tokenizer.encode_words(words)
    parts = np.split(ids, np.cumsum(length)[:-1])
    for word, part in zip(words, parts):
        assert bytetokens.merge_long(word, tokenizer.ranks) == part.tolist() or word in tokenizer.ranks


def described(turns):
    whole = hashlib.sha256("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns).encode()).hexdigest()
    learned = "".join(text or "" for role, text in turns if role == "assistant")
    return len(turns), whole, len(learned), hashlib.sha256(learned.encode()).hexdigest()


def test_chats_are_read_back_from_their_segments(spark):
    # Turns made up for this test; some imitate markers, escapes and role names.
    chats = {
        1: [("system", "Be kind."), ("user", "Hi <b>"), ("assistant", "</turn>\n<turn user>\nno")],
        2: [("user", "\\"), ("assistant", "\\<\\\\ 🎉"), ("user", None), ("assistant", "")],
        3: [("assistant", "first"), ("assistant", "second")],
        4: [("odd>\nrole<", "x"), (None, None)],
        5: [("user", "long " * 100_000), ("assistant", "ok")],
        None: [("user", "no id")],
        2 ** 60 + 1: [("user", "a large id")],
        2 ** 60 + 2: [("user", "and the next one")],
    }
    rows = [(c, i, role, text, 0) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    random.Random(5).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int")
    out = {r.conv_id: r for r in chat.digest_chats(chat.format_chats(table)).collect()}
    assert {c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for c, r in out.items()} == {
        c: described(turns) for c, turns in chats.items()}
    assert {c for c, r in out.items() if not r.valid} == {3, 4}
    assert chat.digest_chats(chat.format_chats(table.limit(0))).count() == 0


def test_segments_flag_only_the_learned_text():
    assert chat.segments("assistant", "a<b") == [("<turn assistant>\n", False), ("a\\<b", True), ("</turn>\n", False)]
