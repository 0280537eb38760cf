"""URL filters: host and path rules first, then a weighted vocabulary.

Strict terms reject a URL alone.  Soft terms are harmless alone and reject it
only when several different ones occur.  Topics are strict in a site's own name
and soft elsewhere, where a page may just be about them.  A term counts where it stands alone,
so ``sex`` isn't found in ``essex``.

A term is written as its forms, parted by spaces, and counts once however many
of them occur.  A hyphen in a form also stands for ``_``, ``.``, ``+`` or nothing.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import text_column

#: Terms that reject a URL alone.
STRICT_TERMS = (
    # adult sites
    "porn porno pornos porns", "x-rated", "hentai", "onlyfans", "xvideos", "xhamster", "xnxx",
    "pornhub", "youporn", "redtube", "brazzers", "chaturbate", "milf milfs", "gangbang gangbangs", "blowjob blowjobs",
    "handjob handjobs", "cumshot cumshots", "bukkake", "camgirl camgirls cam-girl cam-girls", "call-girl call-girls",
    "adult-x adult-xx", "adult-chat adult-cam adult-cams adult-dating",
    "adult-film adult-films adult-movie adult-movies",
    "adult-site adult-sites adult-content adults-only", "adult-video adult-videos adult-toy adult-toys adult-shop",
    "sex-chat sex-cam sex-cams", "sex-tape sex-tapes sex-video sex-videos", "sex-shop sex-toy sex-toys",
    "erotic-massage erotic-massages", "upskirt upskirts", "sugar-daddy sugar-daddies",
    # medicines sold as spam
    "no-prescription without-prescription",
    "penis-enlargement male-enhancement",
    # pirated software and films
    "camrip camrips", "putlocker putlockers", "123movies", "fmovies", "piratebay thepiratebay",
    # fraud, forgeries and advertising networks
    "payday-loan payday-loans", "get-rich-quick make-money-fast", "binary-option binary-options",
    "bitcoin-doubler crypto-doubler", "replica-watch replica-watches replica-bag replica-bags replica-handbags",
    "fake-rolex replica-rolex", "link-farm link-farms", "ad-server ad-servers", "popunder popunders",
    "ad-track ad-tracker ad-trackers ad-tracking",
)
#: Terms that reject a site named for them, and count as soft ones in the rest of a URL.
TOPIC_TERMS = (
    "pornography", "xxx xxxx", "viagra", "cialis", "levitra", "kamagra", "warez", "nulled", "malware", "phishing",
    "spam spams spammer spammers spamming spambot spambots", "hyip hyips",
)
#: Terms that reject a URL when several different ones occur.
SOFT_TERMS = (
    # adult sites
    "adult adults", "sex sexe sexo sexy", "nude nudes nudity nudist", "naked nackt nackte desnuda desnudas",
    "erotic erotica erotik erotico", "escort escorts", "dating", "hookup hookups", "swinger swingers",
    "fetish fetishes", "bdsm bondage", "webcam webcams", "stripper strippers striptease", "brothel brothels",
    "boob boobs tits", "pussy pussies", "cock cocks dick dicks", "anal", "cum", "orgasm orgasms", "orgy orgies",
    "horny", "slut sluts whore whores", "lingerie", "playboy",
    # gambling
    "bet bets betting bettor bettors apuesta apuestas wetten sportwetten", "casino casinos kasino", "poker",
    "jackpot jackpots", "slots", "roulette", "blackjack", "baccarat", "bingo", "lottery lotteries lotto lottos loteria",
    "gamble gambler gamblers gambling", "wager wagers wagering", "bookmaker bookmakers bookie bookies sportsbook",
    # medicines
    "pill pills", "pharmacy pharmacies drugstore drugstores", "sildenafil tadalafil", "steroid steroids",
    "xanax ambien tramadol phentermine oxycontin", "weight-loss",
    # pirated software and films
    "crack cracks cracked", "keygen keygens", "torrent torrents", "serials", "spyware keylogger keyloggers",
    # money and forgeries
    "loan loans", "payday", "forex", "airdrop airdrops", "bad-credit", "fast-cash quick-cash easy-money",
    "replica replicas", "counterfeit counterfeits knockoff knockoffs", "rolex",
    # advertising networks
    "ads adverts advertising", "track tracker trackers tracking serve server servers",
    # lures; winning something and getting it free are one, since "win" also names a system that free programs run on
    "free gratis gratuit gratuits kostenlos win wins winner winners winning", "bonus bonuses", "cheap cheaper cheapest",
    "farm farms",
)
#: Different soft terms that reject a URL.
SOFT_LIMIT = 2

_HOST = re.compile(r"(?s).*?://[^/?#]*")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``rule, verdict`` of the longest rule that fits, else null.

    A rule ``(verdict, host, path)`` fits its host and all subdomains, for paths
    that start with its own.  Of equally long rules, the one with the longer host wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    fits = [
        F.when(
            ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path),
            F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, rule_host, rule_path in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def vocabulary_hits(
    url: Column,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    topics: Sequence[str] = TOPIC_TERMS,
) -> Column:
    """``n_strict, n_soft``: how many different strict and soft terms a URL holds, bounded by no letter or digit.

    Each of ``topics`` is strict in the host and soft behind it.
    """
    terms = {
        form.replace("-", joint): (kind, term)
        for kind, listed in ((2, topics), (1, soft), (0, strict))
        for term in listed
        for form in term.split()
        for joint in ("-", "_", ".", "+", "")
    }

    def count(urls: list[bytes | None]) -> list[tuple[int, int]]:
        automaton = ahocorasick.Automaton()
        for form, (kind, term) in terms.items():
            automaton.add_word(form, (len(form), kind, term))
        automaton.make_automaton()
        out = []
        for url in urls:
            text = (url or b"").lower().decode("utf-8", "replace")
            host = _HOST.match(text)
            host_end = host.end() if host else 0
            found: tuple[set[str], set[str]] = (set(), set())
            for end, (length, kind, term) in automaton.iter(text):
                start = end + 1 - length
                if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                    found[kind if kind < 2 else int(end >= host_end)].add(term)
            out.append((len(found[0]), len(found[1])))
        return out

    return text_column(count, "struct<n_strict:int,n_soft:int>", url)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = SOFT_LIMIT,
    topics: Sequence[str] = TOPIC_TERMS,
) -> DataFrame:
    """``page_id, host, path, rule, verdict, n_strict, n_soft`` for every row of ``pages`` (``page_id``, ``url``).

    The verdict, ``allow`` or ``block``, is that of the longest fitting rule.
    Without one, a strict term or ``soft_limit`` different soft terms block.  A
    null or empty URL has no host, fits no rule and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select(
        "page_id", host.alias("host"), path.alias("path"), vocabulary_hits(F.col("url"), strict, soft, topics).alias("hits")
    ).withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    rejected = (F.col("hits.n_strict") > 0) | (F.col("hits.n_soft") >= soft_limit)
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        "hits.n_strict",
        "hits.n_soft",
    )
