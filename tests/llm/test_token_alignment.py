import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer, pre_tokenizers

from rfmforge.llm.token_alignment import token_links

# Made-up parts: white space, special strings, accents apart from their letters, and the mark that stands for a space.
PARTS = ["a", "The", "tokenizers", " ", " ", " ", "  ", "\n", "'s", "É", "é", "́", "½", "一", "🙂", " ", "\x1c", "\x00", "<|endoftext|>", "<s>", ".", "!!", "don't", "1234", "<0x41>"]


def plain_groups(text, a, b, letters):
    """Groups of a whole text, each tokenizer run over all of it."""
    if not text:
        return []
    ids, others = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    own = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids]
    their = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in others]
    if b"".join(own) != (" " + text).encode() or b"".join(their) != (" " + text).encode():
        return []
    groups, i, j, x, y = [([], [])], 0, 0, 0, 0
    while i < len(own) or j < len(their):
        if x <= y:
            x, i = x + len(own[i]), i + 1
            groups[-1][0].append(ids[i - 1])
        else:
            y, j = y + len(their[j]), j + 1
            groups[-1][1].append(others[j - 1])
        if x == y:
            groups.append(([], []))
    return groups[:-1]


def test_links_equal_a_plain_alignment(spark, odd_docs, tokenizers_dir):
    files = [os.path.join(tokenizers_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rng = random.Random(8)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(1200)] + ["a▁b", "x y ▁"]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    letters = {}
    for code in [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 4096)]:
        letters.update(zip(level.pre_tokenize_str(chr(code))[0][0], chr(code).encode(), strict=True))

    rows = [(r["doc_id"], plain_groups(r["text"], a, b, letters)) for r in docs.collect()]
    counts = Counter((own[-1], their[-1]) for _, groups in rows for own, their in groups)
    most = Counter()
    for (_, other), n in counts.items():
        most[other] = max(most[other], n)
    expected = Counter()
    for doc, groups in rows:
        names = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, their))}" for own, their in groups)
        held = [counts[own[-1], their[-1]] for own, their in groups]
        best = sum(n == most[their[-1]] for n, (_, their) in zip(held, groups, strict=True))
        digest = hashlib.sha256(names.encode()).hexdigest() if groups else ""
        expected[doc, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(groups), best, sum(held), digest] += 1
    found, pairs = token_links(docs, *files)
    assert Counter(map(tuple, found.collect())) == expected
    assert {(r["a"], r["b"]): r["n"] for r in pairs.collect()} == counts
    assert sum(not groups for _, groups in rows) < 100 < len(counts)


def test_no_texts(spark, odd_docs, tokenizers_dir):
    files = [os.path.join(tokenizers_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    for docs in (odd_docs.limit(0), odd_docs.where("text is null")):
        found, pairs = token_links(docs, *files)
        assert (found.count(), pairs.count()) == (docs.count(), 0)
