"""The corpus operators on small invented rows, against brute force or exact round trips."""

import os
import random
import zlib

import numpy as np
import pytest

from reelhouse.llm import (
    chat_format, decontamination, mixing, personal_data, quality, sharding, similarity_join, token_files, vector_dedup,
)
from reelhouse.session import run_dir

DOCS = "doc_id long, text string, source string, score double, hash long, path string, `group` string, n long"


def documents(spark, texts, sources=None):
    """Rows with extra columns whose names the operators use inside."""
    return spark.createDataFrame(
        [(i, t, sources[i] if sources else None, 1.0, 2, "p", "g", 3) for i, t in enumerate(texts)], DOCS)


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_similarity_join_equals_brute_force(spark):
    base = [prose(i, 60).split() for i in range(12)]
    r, texts = random.Random(5), []
    for words in base:
        for edits in (0, 0, 1, 2, 3):
            copy = list(words)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(56)} for t in texts]
    links = {i: {j for j in range(len(sets)) if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(sets))}
    low = list(range(len(sets)))
    for _ in sets:
        low = [min([low[i], *(low[j] for j in links[i])]) for i in range(len(sets))]
    found = {r.doc_id: (r.class_id, r.n_links) for r in similarity_join.similarity_join(documents(spark, texts)).collect()}
    assert found == {i: (low[i], len(links[i])) for i in range(len(sets))}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["same"] * 40 + [f"pair {i // 2}" for i in range(40)] + [f"single {i}" for i in range(120)]
    rows = sharding.balanced_shards(documents(spark, texts), shards=4).collect()
    sizes = [sum(r.shard == s for r in rows) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s])) for s in range(4))
    where = {r.doc_id: r.shard for r in rows}
    assert sum(where[i] == where[i + 1] for i in range(40, 80, 2)) >= 17
    assert {r.doc_id: r.text_crc32 for r in rows} == {i: zlib.crc32(t.encode()) for i, t in enumerate(texts)}


def test_personal_data_by_pattern():
    # Invented addresses and numbers; the card number is a public test number.
    text = "x@y a.b@mail.example.com_c@d.ef 1.2.3.4 999.1.1.1 and 4111 1111 1111 1111 +49 (30) 1234567."
    spans = [(k, text[s:e]) for k, s, e in personal_data.find_spans(text)]
    assert spans == [("email", "a.b@mail.example.com"), ("email", "_c@d.ef"), ("ip", "1.2.3.4"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    assert personal_data.redact("mail a@b.cd from quartz", [("email", 5, 11), ("term", 17, 23)]) == "mail <email> from "


def test_words_that_give_an_address_away_are_marked(spark):
    # An invented address that always comes with an invented nickname.
    texts = [f"{prose(i, 9)} zorblax writes from zz@mail.example.com {prose(i + 50, 5)}" for i in range(5)]
    texts += [f"{prose(i, 12)} writes from" for i in range(100, 160)]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    for i in range(5):
        assert [texts[i][s.start:s.end] for s in rows[i].added] == ["zorblax"]
        assert rows[i].sanitised == texts[i].replace("zorblax", "").replace("zz@mail.example.com", "<email>")
    assert not any(rows[i].added or rows[i].sanitised for i in range(5, 65))


def test_words_that_give_a_rare_address_away_are_marked(spark):
    # Invented addresses of one text each: three share an employer, one names its owner.
    texts = [f"{prose(i, 9)} Quibberco hires via u{i}@quibber.example.com {prose(i + 50, 5)}" for i in range(3)]
    texts += [f"{prose(7, 9)} Zorbmann writes from tilda.zorbmann@mail.example.org {prose(8, 5)}"]
    texts += [f"{prose(i, 12)} writes from hires via" for i in range(100, 160)]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    marked = [[texts[i][s.start:s.end] for s in rows[i].added] for i in range(len(texts))]
    assert marked == [["Quibberco"]] * 3 + [["Zorbmann"]] + [[]] * 60


def test_mix_gives_every_source_its_budget(spark):
    texts = [prose(i, 1 + i % 7) for i in range(60)]
    sources = [("a", "b", None)[min(2, i % 5)] for i in range(60)]
    rows = mixing.mix_sources(documents(spark, texts, sources)).collect()
    for source in ("a", "b", None):
        own = [r for r in rows if sources[r.doc_id] == source]
        assert sum(r.taken for r in own) == int(own[0].target) and own[0].source_size == sum(r.size for r in own)
    assert sum({r.target for r in rows}) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert all(r.taken <= 2 * r.size for r in rows)


def test_token_files_open_in_the_middle(spark, tokenizer):
    from tokenizers import Tokenizer

    texts = [prose(i, 400) for i in range(50)] + ["Don't stop!", None]
    files = token_files.write_token_files(documents(spark, texts), run_dir(spark, "tokens"), tokenizer).orderBy("part").collect()
    plain = Tokenizer.from_file(tokenizer)
    found = {}
    for f in files:
        found |= token_files.FrameReader(f.file).documents([3, 50, 51])
    assert {i: ids.tolist() for i, ids in found.items()} == {
        i: plain.encode(texts[i] or "", add_special_tokens=False).ids + [2] for i in (3, 50, 51)}
    assert [f.start for f in files] == [sum(g.n_tokens for g in files[:i]) for i in range(len(files))]


def test_a_damaged_frame_is_noticed(tmp_path):
    with open(tmp_path / "x.zst", "wb") as out:
        writer = token_files.FrameWriter(out)
        writer.add(1, np.arange(1000, dtype="<u4").tobytes())
        writer.close()
    reader = token_files.FrameReader(str(tmp_path / "x.zst"))
    assert reader.documents([1])[1].tolist() == list(range(1000))
    reader.frames[0, 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        reader.documents([1])


def test_vectors_link_as_by_brute_force(spark):
    r = np.random.default_rng(3)
    centres = r.normal(size=(40, 16))
    x = np.concatenate([centres + r.normal(size=centres.shape) * s for s in (0, 0.05, 0.12, 0.12)]).astype(np.float32)
    rows = [(i, [float(v) for v in row], i % 2) for i, row in enumerate(x)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [None] + [1.0] * 15, 1), (903, rows[0][1], None), (904, rows[2][1], 0), (905, [float("nan")] * 16, 1)]
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v, _ in rows if i < 900 or i == 904}
    label = {i: k for i, _, k in rows}
    for i in unit:
        assert found[i].n_links == sum(j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98 for j in unit)
    assert all(found[i].n_links == 0 and found[i].kept for i in (900, 901, 902, 903, 905))


def test_questions_are_found_with_other_values_if_slots_agree(spark):
    # Invented benchmark questions.
    question = "Anna buys 12 apples for 3 dollars each and sells 12 apples at once so what does Anna earn in the end"
    texts = [
        f"intro words {question} outro",
        question.replace("12", "45").replace("Anna", "Boris").replace("3 dollars", "7 euros"),
        question.replace("12", "45", 1),                      # one number now has two values
        question.upper(), "nothing of the kind", None, "",
    ]
    items = spark.createDataFrame([(7, question, "x"), (8, None, "x"), (9, "", "x")], "item_id long, text string, hash string")
    found = {r.doc_id: r.verbatim for r in decontamination.find_contamination(documents(spark, texts), items).collect()}
    assert found == {0: True, 1: False, 3: True}


def test_quality_model_separates_unseen_texts():
    good, bad = [prose(i, 80) for i in range(60)], [prose(i, 80).replace(" ", "%% | ") for i in range(60, 120)]
    model = quality.fit(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    find = quality.Indicators()
    assert min(model.score(find(t.encode())) for t in good[40:]) > 0.5 > max(model.score(find(t.encode())) for t in bad[40:])


def test_transcripts_get_their_turns_back(spark):
    # Invented chat turns.
    texts = ["User: How far is it?\nAssistant: Two miles.\nFollow the river.\nUser: Thanks",
             "### Human: Hi there\n### AI: Hello", "Maria: Is it open?\nHelper: Yes, until six.", None, "  "]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "conv_id long, text string, chat string")
    rows = {r.conv_id: r for r in chat_format.format_transcripts(frame).collect()}
    assert [(t.role, t.text) for t in rows[0].turns] == [
        ("user", "How far is it?"), ("assistant", "Two miles.\nFollow the river."), ("user", "Thanks")]
    assert rows[1].chat == "<|user|>\nHi there\n<|end|>\n<|assistant|>\nHello\n<|end|>\n"
    assert [t.role for t in rows[2].turns] == ["user", "assistant"]
    assert rows[3].turns == rows[4].turns == [] and rows[3].chat == ""


def test_turns_keep_all_of_their_text(spark):
    # Invented chat turns whose lines look like speaker markers.
    answer = "Yes.\nNote: bring boots.\nhttp://example.org/map\n*Never* go alone.\n(optional) Take a map.\nQuestion: how cold is it?\n**Tip:** ask first."
    texts = [f"User: Can I walk there?\nAssistant: {answer}\nUser: Thanks", f"[user] Can I walk there?\n[assistant] {answer}\n[user] Thanks",
             f"### Human: Can I walk there?\n### AI: {answer}\n### Human: Thanks"]
    frame = spark.createDataFrame(list(enumerate(texts)), "conv_id long, text string")
    for row in chat_format.format_transcripts(frame).collect():
        assert [(t.role, t.text) for t in row.turns] == [("user", "Can I walk there?"), ("assistant", answer), ("user", "Thanks")]
