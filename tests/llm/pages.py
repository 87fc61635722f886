"""Generate synthetic HTML pages in several markup styles, along with their expected article text blocks."""

import random
from html import escape

from tests.llm.support import prose

STYLES = ("semantic", "named", "opaque", "bare", "table")

_TAGS = {
    "menu": "nav",
    "masthead": "header",
    "article": "article",
    "sidebar": "aside",
    "footer": "footer",
}


def _generate_sentences(rng: random.Random, min_count: int, max_count: int) -> str:
    count = rng.randint(min_count, max_count)
    sentences = (
        f"{prose(rng, rng.randint(3, 8))}, {prose(rng, rng.randint(2, 8))}."
        for _ in range(count)
    )
    return " ".join(sentence.capitalize() for sentence in sentences)


def _generate_links(rng: random.Random) -> str:
    return (
        "<ul>"
        + "".join(
            f'<li><a href="/{n}">{prose(rng, rng.randint(1, 6))}</a>' for n in range(6)
        )
        + "</ul>"
    )


def generate_page(rng: random.Random, style: str) -> tuple[str, list[str]]:
    article_blocks = []

    def render_section(role: str, content: str) -> str:
        if style == "semantic" and role in _TAGS:
            return f"<{_TAGS[role]}>{content}</{_TAGS[role]}>"
        if style == "table":
            return f"<table><tr><td>{content}</td></tr></table>"
        css_class = role if style in ("semantic", "named") else f"x{sum(role.encode())}"
        return (
            f"<div>{content}</div>"
            if style == "bare"
            else f'<div class="{css_class}">{content}</div>'
        )

    def add_block(tag: str, text: str) -> str:
        article_blocks.append(text)
        words = escape(text).split(" ")
        if len(words) > 12:
            words[3], words[7] = (
                f'<a href="/more">{words[3]}</a>',
                f"<em>{words[7]}</em>\n",
            )
        return f"<{tag}>{' '.join(words)}</{tag}>"

    body = add_block("h1", prose(rng, 5)) + add_block(
        "p", _generate_sentences(rng, 2, 5)
    )
    for _ in range(rng.randint(1, 8)):
        element_type = rng.choice(["heading", "list", "quote", "advert", None, None])
        if element_type == "heading":
            body += add_block("h2", prose(rng, 3))
        elif element_type == "list":
            body += (
                "<ul>"
                + "".join(add_block("li", prose(rng, 4)) for _ in range(3))
                + "</ul>"
            )
        elif element_type == "quote":
            body += f"<blockquote>{add_block('p', _generate_sentences(rng, 1, 1))}</blockquote>"
        elif element_type == "advert":
            body += render_section(
                "advert", f'{prose(rng, 4)}! <a href="/buy">{prose(rng, 3)}</a>'
            )
        body += add_block("p", _generate_sentences(rng, 1, 5))
    comments = "".join(
        render_section(
            "comment",
            f"<div><b>{prose(rng, 2)}</b></div><p>{_generate_sentences(rng, 1, 3)}</p>",
        )
        for _ in range(rng.randint(0, 8))
    )
    columns = [
        render_section("article", body)
        + render_section("comments", f"<h3>{prose(rng, 1)}</h3>{comments}")
    ]
    sidebar_index = rng.randint(0, 1)
    sidebar = f"<h3>{prose(rng, 2)}</h3><p>{_generate_sentences(rng, 1, 2)}</p>{_generate_links(rng)}"
    columns.insert(sidebar_index, render_section("sidebar", sidebar))
    html = (
        f"<html><head><title>{prose(rng, 4)}</title><script>if (a < b) write('<p>no</p>')</script></head><body>"
        + render_section(
            "cookie-notice",
            f"<p>{_generate_sentences(rng, 1, 2)}</p><button>ok</button>",
        )
        + render_section(
            "masthead", prose(rng, 3) + render_section("menu", _generate_links(rng))
        )
        + render_section("columns", "".join(columns))
        + f"<form><label>{prose(rng, 6)}</label><input name=q><textarea>{prose(rng, 9)}</textarea></form>"
        + render_section(
            "footer",
            f"<p>&copy; {_generate_sentences(rng, 1, 2)}</p>{_generate_links(rng)}",
        )
    )
    return html, article_blocks
