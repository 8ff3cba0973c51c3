"""Plain single-machine versions of the document operators, to compare results with."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash

SPACE = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def lines(docs):
    """doc_id -> lines, dropped lines and what stays."""
    texts = {i: (t or "").split("\n") for i, t in docs}
    key = lambda line: line.strip(SPACE).translate(UPPER)
    held = defaultdict(set)
    for i, ls in texts.items():
        for line in ls:
            held[key(line)].add(i)
    gone = lambda i, line: len(k := key(line)) >= 10 and len(held[k]) > 1 and min(held[k]) != i
    kept = {i: [x for x in ls if not gone(i, x)] for i, ls in texts.items()}
    return {i: (len(texts[i]), len(texts[i]) - len(kept[i]), sha("\n".join(kept[i]))) for i in texts}


def statistics(text):
    """Words, their code points, symbols, repeated lines, words in repeated windows."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in (i, i + 1, i + 2)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def simhash(text):
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, max_bits=2):
    """Smallest reachable id for each id, comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = list(prints)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: find(i) for i in ids}


def secrets(text):
    """Spans in plain sight by kind."""
    text = text or ""
    assign = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, s, e) for s, _, k, e in sorted(found)]


def fold_spans(spans):
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def middle(text, doc_id):
    """Units, form, lengths of prefix and middle, and the output of a fill-in-the-middle text."""
    text = text or ""
    ends = [0] + [m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)]
    n = len(ends) - 1
    h = [int(sha(f"42:{doc_id}")[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted(ends[x % (n + 1)] for x in h[:2])
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def codes(rows, n_parts=8, n_entries=16, rounds=6):
    """(vec_id, vector, label) -> code and errors of each row in order, and all entries, with whole numbers only."""
    good = [(i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(good[0][1]) // n_parts
    cut = lambda v: [tuple(v[p * width:(p + 1) * width]) for p in range(n_parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = list(map(list, zip(*[cut(v) for _, v, _ in sorted(good, key=lambda r: r[0])[:n_entries]], strict=True)))
    for turn in range(rounds + 1):
        nearest = [[min((far(part, e), k) for k, e in enumerate(book)) for part, book in zip(cut(v), books, strict=True)]
                   for _, v, _ in good]
        if turn < rounds:
            for p in range(n_parts):
                for k in range(len(books[p])):
                    own = [cut(v)[p] for (_, v, _), near in zip(good, nearest, strict=True) if near[p][1] == k]
                    if own:
                        books[p][k] = tuple(sum(x) // len(own) for x in zip(*own, strict=True))
    errors = [sum(d for d, _ in near) for near in nearest]
    by_label = Counter()
    for (_, _, label), e in zip(good, errors, strict=True):
        by_label[label] += e
    found = {i: ("".join(f"{k:02x}" for _, k in near), e, by_label[label])
             for (i, _, label), near, e in zip(good, nearest, errors, strict=True)}
    return found, ",".join(str(x) for book in books for entry in book for x in entry)
