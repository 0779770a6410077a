"""Classify HTML elements as content or boilerplate by their class, id or role."""

import re
from enum import IntEnum


class ElementCategory(IntEnum):
    """An element's initial classification, ordered from most to least likely to be article content."""

    PLAIN = 0
    HINTED = 1
    FURNITURE = 2
    COMMENTS = 3
    SEALED = 4


# Boilerplate keywords. The weak ones are also common in article section titles.
_COMMENT_WORDS = "comment comments replies disqus".split()
_STRONG_WORDS = (
    _COMMENT_WORDS
    + (
        "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo nav navbar navigation menu "
        "menubar breadcrumb breadcrumbs pagination masthead footer contentinfo sidebar complementary widget cookie popup "
        "modal newsletter subscribe signup"
    ).split()
)
_WEAK_WORDS = "banner header related share sharing social cookies consent notice alert dialog login search".split()

# Neutral words that only describe position or layout.
_LAYOUT_WORDS = (
    "site page main primary secondary global sub top bottom left right inner outer article articles post posts entry "
    "user reader content text area bar block box button buttons container form icons item links list media panel "
    "section slot thread tools unit wrap wrapper"
).split()

# Matches names that describe page state or topic, such as "has-sidebar", "comments-open" or "tag-cookies".
_STATE = re.compile(
    r"^(has|with|no|without|is|tag|category)\b|\b(open|closed|enabled|disabled|allowed)$"
)

_MAX_NAME_LENGTH = 40
_LAYOUT = "|".join(_LAYOUT_WORDS)
_TELLING = "|".join(_STRONG_WORDS + _WEAK_WORDS)
_BOILERPLATE_NAME = re.compile(f"(?:{_LAYOUT})*({_TELLING})(?:{_LAYOUT}|{_TELLING})*")


def classify_name(tag: str, attribute: str, name: str) -> ElementCategory:
    """Classify a class, id or role name by its boilerplate keywords.

    A name marks boilerplate if it consists only of keywords and optional layout words, like "commentlist", or is a
    class with a strong keyword. Any other name with a keyword is a hint. Section ids usually derive from titles (e.g.
    "market-share"), and cells and spans are named for their role in a table or sentence, so these require both a full
    match and a strong keyword.
    """
    words = re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", name).lower())
    if _STATE.search(" ".join(words)):
        return ElementCategory.PLAIN
    letters = "".join(words)
    full_match = len(letters) <= _MAX_NAME_LENGTH and _BOILERPLATE_NAME.fullmatch(
        letters
    )
    tokens = {*words, *(full_match.groups() if full_match else ())}
    is_strong = not tokens.isdisjoint(_STRONG_WORDS)
    category = (
        ElementCategory.FURNITURE
        if tokens.isdisjoint(_COMMENT_WORDS)
        else ElementCategory.COMMENTS
    )
    if tag in ("td", "span") or (tag, attribute) == ("section", "id"):
        return category if full_match and is_strong else ElementCategory.PLAIN
    if full_match or is_strong and attribute == "class":
        return category
    return (
        ElementCategory.HINTED
        if is_strong or not tokens.isdisjoint(_WEAK_WORDS)
        else ElementCategory.PLAIN
    )
