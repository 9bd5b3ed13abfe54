"""Pre-tokenization: split text into the pieces that byte-pair encoding processes independently."""

from __future__ import annotations

import regex

# Letters and numbers added after Unicode 16.0, as hexadecimal code points. The regex module recognizes them, but
# tiktoken, whose token ids the rank files must match, treats them as unassigned and groups them with punctuation.
LATER_ALPHANUMERICS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
    16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
    1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5
    1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_NEWER_UNICODE_RANGES = [
    [int(bound, 16) for bound in entry.split("-")]
    for entry in LATER_ALPHANUMERICS.split()
]
_NEWER_UNICODE_TRANSLATION = {
    code_point: "\ufffd"
    for bounds in _NEWER_UNICODE_RANGES
    for code_point in range(bounds[0], bounds[-1] + 1)
}
_NEWER_UNICODE_CHARS = frozenset(map(chr, _NEWER_UNICODE_TRANSLATION))


def split_pieces(pattern: regex.Pattern, text: str) -> list[str]:
    """Return all matches of a pattern with no capture groups, classifying letters and numbers as in Unicode 16.0."""
    if text.isascii() or _NEWER_UNICODE_CHARS.isdisjoint(text):
        return pattern.findall(text, concurrent=False)
    return [
        text[match.start() : match.end()]
        for match in pattern.finditer(text.translate(_NEWER_UNICODE_TRANSLATION))
    ]
