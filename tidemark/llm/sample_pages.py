"""Invented web pages of many layouts, whose blocks are marked as main text or not.

They are what the extraction model learns from.  Each page puts one article into a
random layout among menus, notices, adverts, sidebars, forms, comments and footers.
The attribute ``data-part`` marks where main text and other parts begin; the features
never see it.
"""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ren tu sal be or in the an der que la tion ver um est pri sol".split()
MAIN_NAMES = ["article", "content", "post-content", "entry-content", "story-body", "main", "article-body", "post", "text", "page-content"]
SIDE_PARTS = {  # kind -> (tags, names)
    "menu": (["nav", "div", "ul"], ["nav", "menu", "navbar", "main-menu", "breadcrumb", ""]),
    "header": (["header", "div"], ["header", "masthead", "site-header", "top-banner"]),
    "advert": (["div", "aside", "section"], ["ad", "ads", "advert", "ad-slot", "sponsored", "promo", "banner"]),
    "notice": (["div", "section", "dialog"], ["cookie-notice", "consent", "notice", "alert", "popup", "gdpr", "newsletter"]),
    "sidebar": (["aside", "div"], ["sidebar", "widget", "side", "related", "recommended", "rail"]),
    "form": (["form"], ["subscribe", "search", "login", ""]),
    "share": (["div", "ul"], ["share", "social", "tags", "related-posts"]),
    "comments": (["section", "div"], ["comments", "comment-list", "disqus", "respond", "replies", "discussion"]),
    "footer": (["footer", "div"], ["footer", "site-footer", "legal", "copyright"]),
}


class Writer:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.random
        found = ["".join(r.choices(SYLLABLES, k=r.choice([1, 1, 2, 2, 3]))) for _ in range(r.randint(low, high))]
        return " ".join(w + r.choice(["", "", "", "", "", ",", "."]) for w in found).capitalize() + "."

    def element(self, tag: str, inner: str, name: str = "", part: str = "") -> str:
        attributes = f' {self.random.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attributes}" + (f' data-part="{part}"' if part else "") + f">{inner}</{tag}>"

    def links(self) -> str:
        r = self.random
        items = [f'<a href="#">{self.words(1, r.choice([1, 3, 8]))}</a>' for _ in range(r.randint(2, 12))]
        return r.choice([lambda: "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", lambda: " ".join(items)])()

    def side(self, kind: str) -> str:
        r = self.random
        tags, names = SIDE_PARTS[kind]
        tag, name = r.choice(tags), r.choice(names)
        if tag == "div" and not name:
            tag = "nav"
        if kind == "comments":
            inner = "".join(self.element(r.choice(["div", "p", "li"]), self.words(3, 60), r.choice(["comment", ""]))
                            for _ in range(r.randint(1, 8)))
        elif kind in ("menu", "share"):
            inner = self.links()
        elif kind == "form":
            inner = f"<label>{self.words(1, 4)}</label><input name=q><button>{self.words(1, 2)}</button>"
        else:
            inner = r.choice([lambda: self.words(2, 30), lambda: f"<p>{self.words(3, 50)}</p>", lambda: self.links(),
                              lambda: f"<h3>{self.words(1, 5)}</h3><p>{self.words(5, 40)}</p>" + self.links()])()
        return self.element(tag, inner, name, "side")

    def article(self) -> str:
        r = self.random
        parts = [f"<h1>{self.words(2, 12)}</h1>"] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 1, 2, 3, 5, 8, 14])):
            text = self.words(1, r.choice([3, 12, 60, 150]))
            if r.random() < 0.2:
                text = f"<b>{self.words(1, 8)}<br>" + text
            if r.random() < 0.15:
                text += f' <a href="#">{self.words(1, 4)}</a> ' + self.words(2, 20)
            parts.append(r.choices(["<p>{}</p>", "<p>{}", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<div>{}</div>",
                                    "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>"], [60, 12, 6, 4, 6, 6, 2, 2])[0].format(text))
            if r.random() < 0.06:
                parts.append(self.side(r.choice(["advert", "share", "notice", "form", "sidebar"])))
        if r.random() < 0.12:
            parts.append(self.side(r.choice(["comments", "share", "footer"])))
        return "".join(parts)

    def page(self) -> str:
        r = self.random
        tag = r.choice(["article", "article", "main", "div", "div", "section", "td"])
        name = r.choice(MAIN_NAMES) if tag in ("div", "section", "td") or r.random() < 0.3 else ""
        body = self.element(tag, self.article(), name, "main")
        if tag == "td":
            body = f"<table><tr>{body}</tr></table>"
        around = lambda kinds, p: "".join(self.side(k) for k in kinds if r.random() < p)
        body = around(["header", "menu", "notice", "advert", "form"], 0.45) + body + around(["share", "comments", "sidebar", "advert"], 0.35)
        for _ in range(r.choice([0, 0, 1, 2])):
            body = self.element(r.choice(["div", "main"]), body, r.choice(["wrapper", "container", "page", "layout", ""]))
        body = around(["menu", "advert", "notice"], 0.4) + body + around(["sidebar", "notice", "footer"], 0.5)
        return f"<html><head><title>{self.words(2, 6)}</title></head><body>{body}" + r.choice(["</body></html>", ""])


def sample_pages(count: int, seed: int = 11) -> list[str]:
    """The same ``count`` pages for the same seed."""
    writer = Writer(seed)
    return [writer.page() for _ in range(count)]
