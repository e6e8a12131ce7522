"""Generate a small labelled training set for the default decision tree from synthetic pages.

Each page uses one of three markup styles: semantic HTML tags, descriptive class names, or plain
divs, where only word counts and links distinguish the sections.
"""

import random

from subscriber_mart.llm.html_blocks import BlockFeatures, extract_text_blocks

# Articles and boilerplate use different placeholder words, so labels can be derived from the text.
ARTICLE_WORD, OTHER_WORD = "prose", "other"


def generate_labelled_blocks(
    num_pages: int = 240, seed: int = 0
) -> list[tuple[BlockFeatures, bool]]:
    rng = random.Random(seed)
    blocks = (
        block
        for i in range(num_pages)
        for block in extract_text_blocks(generate_page(rng, i % 3))
    )
    return [(features, ARTICLE_WORD in text) for text, features in blocks]


def generate_page(rng: random.Random, style: int) -> str:
    def make_section(tag: str, class_name: str, inner_html: str) -> str:
        if style == 0 and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f'<div class="{class_name}">{inner_html}</div>'
            if style < 2
            else f"<div>{inner_html}</div>"
        )

    def make_text(min_words: int, max_words: int, word: str = OTHER_WORD) -> str:
        return " ".join([word] * rng.randint(min_words, max_words))

    def make_links(max_words: int) -> str:
        items = (
            f'<li><a href="/">{make_text(1, max_words)}</a></li>'
            for _ in range(rng.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def sample_sections(*sections: str) -> str:
        return "".join(rng.sample(sections, rng.randint(0, len(sections))))

    def make_passage() -> str:
        short_text = make_text(1, 12, ARTICLE_WORD)
        link = f'<a href="/">{make_text(1, 9, ARTICLE_WORD)}</a>'
        paragraph = f"<p>{make_text(10, 150, ARTICLE_WORD)}</p>"
        markup_dependent = [
            f"<p>{link}</p>",
            f"<div>{short_text}</div>",
            make_advert(),
            make_links(6),
        ] * (style < 2)
        return rng.choice(
            [paragraph] * 4
            + [
                f"<p>{short_text}</p>",
                f"<p>{short_text} {link}</p>",
                f"<h2>{short_text}</h2>{paragraph}",
            ]
            + [f"<ul><li>{short_text}<li>{short_text} {link}</ul>"]
            + [f"<div>{make_text(20, 90, ARTICLE_WORD)}</div>"]
            + markup_dependent
        )

    def make_advert() -> str:
        return make_section("div", "advert", make_text(2, 16))

    def make_comment() -> str:
        byline = f'<a href="/">{make_text(1, 2)}</a> {make_text(0, 3)}'
        return f"<div><div>{byline}</div><p>{make_text(3, 50)}</p></div>"

    passages = [make_passage() for _ in range(rng.randint(0, 9))]
    passages.append(f"<p>{make_text(60 if style == 2 else 1, 150, ARTICLE_WORD)}</p>")
    rng.shuffle(passages)
    article = sample_sections(f"<h1>{make_text(1, 14, ARTICLE_WORD)}</h1>") + "".join(
        passages
    )
    before_article = sample_sections(
        make_section(
            "header",
            "site-header",
            f"<h2>{make_text(1, 3)}</h2><p>{make_text(3, 8)}</p>",
        ),
        make_section("nav", "menu", make_links(2)),
        make_section(
            "div",
            "cookie-notice",
            f'<p>{make_text(10, 40)} <a href="/">{make_text(1, 3)}</a></p>',
        ),
        f"<div>{make_text(2, 30)}</div>",
        make_advert(),
    )
    after_article = sample_sections(
        make_section(
            "aside",
            "sidebar",
            f"<h3>{make_text(1, 3)}</h3>{make_links(8)}<p>{make_text(5, 40)}</p>",
        ),
        make_section(
            "div", "comments", "".join(make_comment() for _ in range(rng.randint(1, 3)))
        ),
        make_section("form", "newsletter", f"<p>{make_text(4, 20)}</p><input>"),
        f"<div><p>{make_text(5, 50)}</p></div>",
        make_advert(),
    )
    footer = sample_sections(make_section("footer", "footer", make_text(3, 25)))
    return f"<body>{before_article}{make_section('article', 'post', article)}{after_article}{footer}</body>"
