"""Token counts, language-model scores, source mixing and the pipeline."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from dairyspec.llm.automaton import END, ORDER, Automaton, count_grams, merged_counts, normalized
from dairyspec.llm.language_model import score_documents
from dairyspec.llm.mixing import mix_sources, mixed_documents
from dairyspec.llm.token_counts import Encoder, count_long, count_tokens


def _long_texts():
    draw = random.Random(2)
    parts = ["hello", "don't", "  ", "\n", "<|endoftext|>", "漢字", "é", "12345", "x" * 40, "!?", "word"]
    return [" ".join(draw.choice(parts) for _ in range(1500)) for _ in range(5)] + ["y" * 9000, "a " + "z" * 5000 + " b" * 900]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_spliced_counts_equal_whole_counts(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        encoder = Encoder(name, file.read())
    texts = _long_texts()
    assert [count_long(encoder, text, 500, 16) for text in texts] == encoder.counts(texts)


def test_token_counts(documents, odd_rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(200 + i, text) for i, text in enumerate(_long_texts())] + odd_rows
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 2048) for i, t in rows]
    for whole_words in (False, True):
        found = count_tokens(documents(rows), path, chunk=2000, whole_words=whole_words).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert count_tokens(documents([]), path).collect() == []


def test_language_model(documents, odd_rows):
    draw = random.Random(4)
    texts = [(i, " ".join(draw.choice(["the", "cat", "Sat", "on", f"mat{draw.randrange(40)}"]) for _ in range(draw.randrange(30)))) for i in range(120)]
    rows = texts + [(1000 + i, text) for i, text in odd_rows if i is not None and i < 100]
    training = [(i, t) for i, t in rows if i % 10]
    tokens = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]
    counts = Counter(token for _, text in training for token in tokens(text))
    total = counts.total()
    base = lambda text: sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text))
    found = {r.doc_id: r for r in score_documents(documents(rows), documents(training)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens(text)), sum(t in counts for t in tokens(text)), total)
        assert row.base_score == pytest.approx(base(text), rel=1e-9)
        assert row.score < 0
    blank = score_documents(documents([(1, "ab")]), documents([])).first()
    assert (blank.n_known, blank.train_tokens) == (0, 0) and blank.score == pytest.approx(3 * math.log10(1 / 256), rel=1e-5)


def test_automaton_is_a_smoothed_backoff_model():
    """Scores equal the recursive definition, and each context's probabilities add up to one."""
    texts = [normalized(t) for t in ["the cat sat", "the mat", "a cat", "that"]]
    codes, n = merged_counts(*map(list, zip(*count_grams(texts), strict=True)))
    seen = {length: Counter() for length in range(ORDER)}
    for length in seen:
        for code, times in zip(codes.tolist(), n.tolist(), strict=True):
            seen[length][code & ((1 << 8 * (length + 1)) - 1)] += times
    model = Automaton(codes, n, *merged_counts([codes & 65535], [n]))

    def chance(context, byte):
        shorter = chance(context[1:], byte) if context else 1 / 256
        after = {arc & 255: times for arc, times in seen[len(context)].items() if arc >> 8 == int.from_bytes(context, "big")}
        if not after:
            return shorter
        return (after.get(byte, 0) + len(after) * shorter) / (sum(after.values()) + len(after))

    tests = [normalized(t) for t in ["the cat", "", "zebra that mat", "sat sat the"]]
    expected = []
    for text in tests:
        padded = bytes([END]) * (ORDER - 1) + text
        expected.append(sum(math.log10(chance(padded[i:i + ORDER - 1], byte)) for i, byte in enumerate(text)))
    assert model.score(tests) == pytest.approx(expected, rel=1e-5)
    contexts = np.unique(codes >> 8)
    after = model.weights(((contexts[:, None] << 8) | np.arange(256)).ravel()).reshape(-1, 256)
    assert (10.0 ** after).sum(axis=1) == pytest.approx(1, rel=1e-5)


def test_rare_contexts_count_in_a_large_corpus(documents):
    """Contexts seen a few times stay states when common text outweighs them a million to one."""
    training = [(i, "filler " * 20_000) for i in range(10)] + [(20 + i, "quick zebra") for i in range(3)]
    rows = [(1, "quick zebra"), (2, "zebra quilt"), (None, "quick zebra"), (None, "filler zebra"), (2, "filler")]
    codes, n = merged_counts(*map(list, zip(*count_grams(normalized(text) for _, text in training), strict=True)))
    expected = Automaton(codes, n, *merged_counts([codes & 65535], [n])).score([normalized(text) for _, text in rows])
    known = [3, 2, 3, 3, 2]
    for at_once in (10**6, 8):
        found = score_documents(documents(rows), documents(training), grams_at_once=at_once).collect()
        assert sorted((r.n_known, round(r.score, 6)) for r in found) == sorted(zip(known, expected.round(6).tolist(), strict=True))
    assert expected[0] > -6


def _targets(sizes, share=1.5):
    """Share by weight, cut full sources, and share again until none is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    full, rest = {}, share * sum(sizes.values())
    while True:
        open_ = [name for name in names if name not in full]
        level = (rest - sum(full.values())) / sum(weight[name] for name in open_)
        over = [name for name in open_ if weight[name] * level > 2 * sizes[name]]
        if not over:
            return {name: full.get(name, weight[name] * level) for name in names}
        full |= {name: 2 * sizes[name] for name in over}


def _mix_rows():
    draw = random.Random(6)
    return [(i, " ".join(["w"] * draw.randrange(40)) if i % 17 else None, draw.choice(["a"] * 9 + ["B", "é", "b", None, "", "z"])) for i in range(900)]


def test_mixing(documents, odd_rows):
    rows = _mix_rows()
    found = {r.doc_id: r for r in mix_sources(documents(rows)).collect()}
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    targets, taken = _targets(sizes), Counter()
    for i, text, source in rows:
        row = found[i]
        assert (row.size, row.source_size) == (len((text or "").split()), sizes[source])
        assert row.target == pytest.approx(targets[source]) and 0 <= row.taken <= 2 * row.size
        taken[source] += row.taken
    assert all(targets[s] - 1.001 <= taken[s] <= targets[s] + 0.001 for s in sizes)
    assert {r.doc_id: r for r in mix_sources(documents(rows).repartition(7)).collect()} == found
    used = Counter()
    for r in mixed_documents(documents(rows)).collect():
        assert len(r.text.split()) == r.words
        used[r.doc_id] += r.words
    assert used == Counter({i: r.taken for i, r in found.items() if r.taken})
    assert len(mix_sources(documents(odd_rows)).collect()) == len(odd_rows)
    assert mix_sources(documents([])).collect() == []


def test_repeated_and_unnamed_rows_are_mixed_once_each(documents):
    rows = [(1, "a b c d", "web")] * 3 + [(None, "e f", "web"), (None, "g h", "web"), (2, "i j k l", "web")]
    found = mixed_documents(documents(rows), share=2.0).collect()
    assert Counter((r.doc_id, r.text, r.epoch) for r in found) == Counter((i, text, epoch) for i, text, _ in rows for epoch in (1, 2))


def test_exact_duplicates_leave_one_row_a_text(spark, documents):
    rows = [(1, "same row")] * 4 + [(2, "named"), (None, "named"), (3, "named")] + [(None, "no  id"), (None, "no id")] + [(4, "x"), (5, "x"), (6, "y")]
    found = corpus_pipeline.drop_exact_duplicates(spark, documents(rows), "").collect()
    assert sorted((r.doc_id or 0, r.text.replace("  ", " ")) for r in found) == [(0, "no id"), (1, "same row"), (2, "named"), (4, "x"), (6, "y")]


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert 0.6 * before < kept.count() <= before, name
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.count() > 0 and {"doc_id", "text", "epoch", "words"} <= set(mixed.columns)


def test_other_columns_may_have_any_name_and_type(spark, documents):
    # Made up for the test: columns named like the ones used inside, a map, and a row that occurs twice.
    rows = [(1, "same row"), (1, "same row"), (2, "other text"), (None, None)]
    names = ["words", "epoch", "full_size", "mixed_row", "text_key", "row", "doc", "size"]
    docs = documents(rows).selectExpr("doc_id", "text", "lang", "source", *[f"concat('{n}', text) as {n}" for n in names], "map('k', doc_id) as tags")
    kept = corpus_pipeline.drop_exact_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2]
    mixed = mixed_documents(docs)
    assert sorted(mixed.columns) == sorted(docs.columns)
    found = mixed.collect()
    assert {r.doc_id for r in found} == {1, 2} and all(r.row == f"row{r.text}" or r.words < 2 for r in found)
    assert sum(r.words for r in found) == 9 and all(r.tags == {"k": r.doc_id} for r in found)
