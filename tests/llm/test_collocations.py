"""Phrases against a brute-force count, and the filters' round trip."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stepwise.llm import collocations as C


def brute_force(rows, min_count, top):
    pieces = defaultdict(list)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces[lang or "und"] += [re.findall("[^ \t]+", p) for p in re.split("[.,;:!?\n-\r]", lowered)]
    out = []
    for lang, found in pieces.items():
        f = Counter(tuple(p[i:i + n]) for p in found for n in (1, 2, 3, 4) for i in range(len(p) - n + 1))
        often = [g for g, a in f.items() if len(g) > 1 and a >= min_count]
        inside = defaultdict(int)
        for g in often:
            for part in {g[i:i + n] for n in range(2, len(g)) for i in range(len(g) - n + 1)}:
                inside[part] = max(inside[part], f[g])
        ranked = []
        for g in often:
            if 100 * inside[g] >= 80 * f[g]:
                continue
            score, _, l, r = min((2_000_000 * f[g] // (f[g[:k]] + f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
            ranked.append((-score, -f[g], " ".join(g).encode(), l, r))
        n = sum(map(len, found))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_brute_force_count(spark, odd_documents, no_documents):
    rows = [(r.text, r.lang) for r in odd_documents.select("text", "lang").collect()]
    for min_count, top in ((5, 2000), (30, 40)):
        got = sorted(tuple(r) for r in C.collocations(odd_documents, min_count, top).collect())
        assert got == brute_force(rows, min_count, top) and len(got) > 20
    assert C.collocations(no_documents).count() == 0


def test_chunks_of_any_size_give_the_same_counts(odd_documents):
    def counted(chunk_bytes):
        return sorted((tuple(r.phrase), r.a) for r in C.count_phrases(odd_documents, 10, chunk_bytes)[2].collect())
    assert counted(3000) == counted(2**24)


def test_word_numbers_are_kept_whole():
    numbers, words, counts = C.number_words([b"b a\tA. a", b"", b"c"])
    assert [words[i - 1] if i else "|" for i in numbers] == ["b", "a", "a", "|", "a", "|", "|", "c"]
    assert dict(zip(words, counts)) == {"a": 3, "b": 1, "c": 1} and words[0] == "a"
    assert C.unsqueeze(C.squeeze(numbers)).tolist() == numbers.tolist()


@pytest.mark.parametrize("n", [2, 3, 4])
@pytest.mark.parametrize("bits, quotient_bits", [(1, 3), (7, 0), (16, 5), (20, 12), (32, 20), (32, 0)])
def test_packed_phrases_come_back_whole(n, bits, quotient_bits):
    draw = random.Random(bits)
    words = [np.array([draw.getrandbits(bits) for _ in range(500)], np.uint64) for _ in range(n)]
    codec = C.PhraseCodec(n, bits, quotient_bits)
    left, right = codec.encode(words)
    assert len(set(zip(left.tolist(), right.tolist()))) == len(set(zip(*[w.tolist() for w in words])))
    quotients, rest = codec.split(left)
    a, b = codec.widths
    for at in range(0, 500, 50):
        one = slice(at, at + 1)
        again = codec.join(int(quotients[at]), C._from_bytes(C._to_bytes(rest[one], a).tobytes(), a))
        other = C._from_bytes(C._to_bytes(right[one], b).tobytes(), b)
        assert [w[0] for w in codec.decode(again, other)] == [w[at] for w in words]
    if bits > 7 and quotient_bits > 3:
        assert len(set((quotients >> (quotient_bits - 3)).tolist())) == 8       # spread over all shards
