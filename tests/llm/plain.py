"""Reference implementations of the operators, using plain Python or the upstream tokenizer libraries."""

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, cycle
from pathlib import Path

import regex
import tiktoken
from tokenizers import Tokenizer

from locusrank.llm.pretokens import PATTERN
from locusrank.llm.queries import COUNTING_TOKENIZER, TRAINING_RANKS, get_tokenizer_path
from locusrank.llm.secret_scan import ALLOW_LIST, CHARACTER_CLASSES


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(COUNTING_TOKENIZER))


def token_count(text: str | None) -> int:
    return len(_load_tokenizer().encode(text or "", add_special_tokens=False).ids)


@cache
def _load_encoding() -> tiktoken.Encoding:
    entries = map(
        bytes.split, Path(get_tokenizer_path(TRAINING_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def token_ids(text: str | None) -> list[int]:
    return _load_encoding().encode_ordinary(text or "")


def measures(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_failed_rules(text: str | None) -> set[str]:
    n_words, n_chars, n_symbols, n_repeated_lines, n_repeated_words = measures(text)

    def per_word(count: int) -> float:
        return count / max(n_words, 1)

    tokens = words(text)
    tokens_after_whitespace = (
        tokens[1:] if tokens and text.startswith(tokens[0]) else tokens
    )
    failed_by_rule = {
        "too_short": n_words < 50,
        "repetitive": per_word(n_repeated_words) > 0.5,
        "odd_word_length": n_words > 0 and not 3 <= per_word(n_chars) <= 10,
        "symbol_heavy": per_word(n_symbols) > 0.1,
        "repeated_lines": n_repeated_lines / len((text or "").split("\n")) > 0.3,
        "shouting": per_word(
            sum(bool(re.search("[A-Z][A-Z]", word)) for word in tokens)
        )
        > 0.5,
        "few_letters": per_word(
            sum(not any(map(str.isalpha, word)) for word in tokens_after_whitespace)
        )
        > 0.2,
        "trailing_off": per_word(
            sum(word.count("...") + word.count("…") for word in tokens)
        )
        > 0.1,
    }
    return {rule for rule, failed in failed_by_rule.items() if failed}


def entropy(symbols: str) -> float:
    return -sum(
        count / len(symbols) * math.log2(count / len(symbols))
        for count in Counter(symbols).values()
    )


def find_all_secrets(text: str | None) -> list[tuple[str, int, int]]:
    high_entropy_spans = [
        (kind, *match.span())
        for kind, alphabet, window, min_entropy in CHARACTER_CLASSES
        for match in re.finditer(f"[{re.escape(alphabet)}]{{{window},}}", text or "")
        if not any(regex.search(pattern, match[0]) for pattern in ALLOW_LIST)
        and any(
            entropy(match[0][offset : offset + window]) >= min_entropy
            for offset in range(len(match[0]) - window + 1)
        )
    ]
    spans = find_base_secrets(text)
    for kind, start, end in high_entropy_spans:
        if not any(
            span_start <= start and end <= span_end for _, span_start, span_end in spans
        ):
            spans.append((kind, start, end))
    return sorted(spans, key=lambda span: span[1])


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = (
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, 1))
    } - {()}


def components(nodes, edges) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def text_components(
    texts: dict[int, str | None], shingle_size: int, min_jaccard_percent: int
) -> dict[int, int]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= min_jaccard_percent * (len(a) + len(b) - overlap)
    ]
    return components(texts, edges)


def mix_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    targets, remaining = {}, Fraction(sum(sizes.values()))
    while weights:
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if allocations[source] > 3 * sizes[source]
        }
        for source, target in (capped or allocations).items():
            targets[source], remaining = float(target), remaining - target
            del weights[source]
    return targets


class NgramModel:
    """Recursively interpolated n-gram model. The empty string is both the start and end token."""

    def __init__(self, texts, order: int = 3, smoothing_strength: float = 8.0) -> None:
        self.order = order
        self.caution = smoothing_strength
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.ngrams(text)
            for start in range(len(ngram))
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.total = sum(self.counts[word,] for word in self.words)

    def ngrams(self, text: str | None) -> list[tuple[str, ...]]:
        tokens = ["", *words((text or "").encode().lower().decode()), ""]
        return [
            tuple(tokens[max(0, stop - self.order) : stop])
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple[str, ...]) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_mass = self.caution * max(context_count, 1) ** math.log(
            len(self.words) + 2, self.total + 2
        )
        return (self.counts[ngram] + backoff_mass * self.probability(ngram[1:])) / (
            context_count + backoff_mass
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return one row per node of the conversation prefix trie.

    Each row holds the minimum conversation ID, depth, parent's minimum conversation ID, conversation count,
    child count, leaf count, bytes saved and a digest of the IDs of conversations that end at the node.
    """
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_rows = ids_by_prefix[prefix], children[prefix]
        n_leaves = sum(row[5] for row in child_rows) or 1
        saved_bytes = sum(row[6] for row in child_rows) + (len(conv_ids) - 1) * (
            len(prefix[-1][1].encode()) if prefix else 0
        )
        terminal_digest = sha256(
            ",".join(
                str(conv_id)
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(prefix)
            )
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                conv_ids[0],
                len(prefix),
                parent_id,
                len(conv_ids),
                len(child_rows),
                n_leaves,
                saved_bytes,
                terminal_digest,
            )
        )
        children[prefix[:-1]].append(rows[-1])
    return rows
