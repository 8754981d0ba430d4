"""Naive reference implementations of the corpus operators."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import xxhash


def classes_of(num_nodes, edges):
    """Return the connected component of each node as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def min_component_ids(ids, edges):
    """Return the smallest non-null id in each row's connected component."""
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in classes_of(len(ids), edges)
    ]


def simhash(text, width=3):
    """Compute the unsigned 64-bit SimHash fingerprint bit by bit."""
    words = re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))
    shingles = [
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def repeated_ranges(rows, length):
    """For each (id, bytes) row, return the maximal ranges covered by substrings that also occur under a smaller id."""
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - length + 1):
            min_doc_ids.setdefault(text[start : start + length], doc_id)
    ranges = []
    for doc_id, text in rows:
        covered = bytearray(len(text))
        for start in range(len(text) - length + 1 if doc_id is not None else 0):
            if min_doc_ids[text[start : start + length]] < doc_id:
                covered[start : start + length] = b"x" * length
        ranges.append([match.span() for match in re.finditer(b"x+", covered)])
    return ranges


def remove_ranges(text, ranges):
    """Return the text with the given byte ranges removed."""
    remaining = bytearray(text)
    for start, end in reversed(ranges):
        del remaining[start:end]
    return bytes(remaining)


def find_high_confidence_secrets(text):
    """Return (kind, start, end) for each credential assignment, access key and hex string, sorted by start."""
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def ascii_lower(text):
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def exact_duplicate_groups(rows):
    """For each (id, text) row, return its id, canonical id, group size, whether it is retained, and digest."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append(doc_id)
    return [
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def rank_documents(documents, items, k):
    """Score every item-document pair and return (item id, rank, document id, score) for each item's top k."""

    def count_terms(text):
        return Counter(
            re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        )

    doc_terms = [
        (doc_id, count_terms(text)) for doc_id, text in documents if count_terms(text)
    ]
    num_docs = len(doc_terms)
    total_length = sum(term_freqs.total() for _, term_freqs in doc_terms)
    doc_freqs = Counter(term for _, term_freqs in doc_terms for term in term_freqs)

    def bm25_score(query_terms, term_freqs):
        length_norm = 50 + 50 * term_freqs.total() * num_docs // total_length
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf[term]
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 20 * length_norm))
            for term in query_terms
        )

    hits = []
    for item_id, text in items:
        scores = sorted(
            (-bm25_score(count_terms(text), term_freqs), doc_id)
            for doc_id, term_freqs in doc_terms
            if doc_id is not None
        )
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        ]
    return hits


def is_one_edit(a, b):
    """Return whether two words differ by exactly one insertion, deletion or substitution."""
    if len(a) == len(b):
        return sum(left != right for left, right in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def spelling_variants(words, min_length=6, min_count=5):
    """Return (word, preferred form, root, count, neighbour count, form count) by enumerating all single edits."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if word and len(word) >= min_length and n >= min_count
    }
    letters = {"", *"".join(counts)}

    def generate_edits(word):
        positions = range(len(word) + 1)
        return {
            word[:i] + letter + word[i + num_deleted :]
            for i in positions
            for num_deleted in (0, 1)
            for letter in letters
        }

    neighbours = {
        word: [
            other for other in generate_edits(word) if other in counts and other != word
        ]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]
