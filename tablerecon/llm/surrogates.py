"""Replace personal data in texts by surrogates of the same kind.

Every detected entity gets a made-up value that keeps its kind and format:
numbers keep their punctuation and length, cards a valid check digit, names
their gender, script and case. Surrogates come from a keyed hash, so one
entity has one surrogate in all documents, and nobody without the key can
recompute them. Surrogates that two entities share, or that equal a real
entity, are drawn again until all are distinct.

Names are replaced word by word. A title, an introduction ("my name is") or a
common given name before a further name tells where a person is named, and the
words found there are then replaced wherever they stand in the document. So
full names, short forms and bare surnames of one person stay together. Names
that are ordinary words too, such as Brown or May, are replaced within a
person's name only.

Only DataFrame functions are used; entities are shuffled on their own, and
texts once, to meet their surrogates.
"""

from __future__ import annotations

import os
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.llm.common import read_table, stored

#: Forms of address with the gender they tell: male, female or none.
TITLES = {
    "m": ["Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "Г-н", "Господин", "Κύριος", "Κος"],
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Sra", "Señorita", "Signora", "Г-жа", "Госпожа", "Κυρία", "Κα"],
    "n": ["Dr", "Doctor", "Doktor", "Docteur", "Doctora", "Prof", "Professor", "Professorin", "Professeur", "Profesor", "Profesora", "Доктор", "Профессор", "Δρ", "Καθηγητής"],
}
#: What people say before their own name.
INTRODUCTIONS = ["name is", "ich heiße", "je m'appelle", "je m’appelle", "me llamo", "mi nombre es", "меня зовут", "με λένε"]
#: Given names common enough to tell a person when another name follows.
COMMON_NAMES = {
    "m": """Alexander Andrew Anthony Antonio Carlos Charles Christopher Daniel David Edward Francisco Frank François Fernando
        George Hans Henry Jack Jacques James Javier Jean John Johannes José Joseph Juan Jürgen Karl Kevin Klaus Luis Manuel
        Mark Matthew Michael Michel Miguel Nicolas Patrick Paul Pedro Peter Philippe Pierre Richard Robert Stefan Stephen
        Steven Thomas William Wolfgang Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей Γιώργος Γιάννης Νίκος Παύλος""".split(),
    "f": """Alice Amy Andrea Angela Anna Anne Barbara Carmen Catherine Christine Elizabeth Emily Emma Françoise Hannah
        Helen Isabel Jane Jennifer Jessica Karin Katharina Kate Laura Linda Lisa Lucía Margaret Maria María Marie Martha Mary
        Monika Nathalie Nicole Patricia Petra Rachel Sabine Sandra Sarah Sophie Susan Teresa Ursula
        Анна Екатерина Елена Мария Наталья Ольга Татьяна Ελένη Κατερίνα Μαρία Σοφία""".split(),
}
#: Names that are also ordinary words, and words that may open a sentence
#: right after a name; alone they are no sign of the person.
ORDINARY = """april august june may brown black white green gray grey rose lily daisy violet hope faith grace joy
    baker bishop cook carpenter hunter king prince price young long short little sharp rich day winter summer
    hill wood woods stone field forest lake rivers banks bell bush north west berg stein wald wolf vogel koch könig bauer
    braun schwarz weiß klein mark jack bill the and but he she it we you they who when where in on at of for to is was
    der die das und er sie es le la les et il elle el los y""".split()
#: Given names by script and gender.
GIVEN_NAMES = {
    "latin": {
        "m": ["Adam", "Bruno", "David", "Felix", "Hugo", "Leo", "Martin", "Oscar"],
        "f": ["Anna", "Clara", "Elena", "Irene", "Julia", "Laura", "Maria", "Sofia"],
        "n": ["Alex", "Charlie", "Dominique", "Kim", "Luca", "Noor", "Robin", "Sascha"],
    },
    "cyrillic": {
        "m": ["Антон", "Борис", "Виктор", "Глеб", "Иван", "Олег", "Павел", "Юрий"],
        "f": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
        "n": ["Валя", "Женя", "Паша", "Саша", "Слава", "Тоня", "Шура", "Юля"],
    },
    "greek": {
        "m": ["Αλέξης", "Γιώργος", "Δημήτρης", "Κώστας", "Μάριος", "Νίκος", "Πέτρος", "Στέλιος"],
        "f": ["Άννα", "Ελένη", "Ζωή", "Ιωάννα", "Κατερίνα", "Μαρία", "Νίκη", "Σοφία"],
        "n": ["Άρτεμις", "Βάγια", "Θάλεια", "Ίρις", "Κάλλη", "Λίνα", "Ρένα", "Φάνη"],
    },
}
#: Sixteen syllables each, one for every hexadecimal digit.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "lu", "ma", "ne", "pi", "ro", "su", "ta", "ve", "wi", "zo", "ka", "re"],
    "cyrillic": ["ба", "де", "фи", "го", "лу", "ма", "не", "пи", "ро", "су", "та", "ве", "ви", "зо", "ка", "ре"],
    "greek": ["βα", "δε", "φι", "γο", "λυ", "μα", "νε", "πι", "ρο", "συ", "τα", "βε", "θι", "ζο", "κα", "ρε"],
}
_ALL_TITLES = "|".join(t for titles in TITLES.values() for t in titles)
_ALL_NAMES = "|".join(n for names in COMMON_NAMES.values() for n in names)
_TITLED = rf"(?:(?:{_ALL_TITLES})\.? )++|(?:{'|'.join(INTRODUCTIONS)}) "
#: Country calling codes have one digit (1, 7), two (those listed) or three.
_COUNTRY = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
#: Words in lower case that may stand within a name.
PARTICLES = ["de", "de la", "de las", "de los", "del", "da", "do", "dos", "das", "di", "della", "du", "van", "van de", "van den", "van der", "von", "von der", "y", "bin", "ibn", "al", "el"]
#: One word of a name, without a genitive 's.
_NAME = r"(?<![\p{L}\p{M}\p{N}])\p{Lu}(?:[\p{L}\p{M}]++(?:['’](?![sS](?!\p{L}))[\p{L}\p{M}]++)?+|['’][\p{L}\p{M}]{2,}+)"
_BEFORE_NAME = rf"(?:(?:{'|'.join(sorted(PARTICLES, key=len, reverse=True))}) )?+(?:\p{{Lu}}\. ?)*+(?!(?:{_ALL_TITLES})[. ])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: The kinds of entities, in order of precedence where two match. A run of
#: characters is tried once, so long texts without breaks cost no more.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,6}\.[A-Za-z]{2,24}",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?:{_TITLED}|(?=\p{{Lu}})(?:{_ALL_NAMES})[ -]){_BEFORE_NAME}{_NAME}(?:[ -]{_BEFORE_NAME}{_NAME})*+",
    "ip": rf"(?<![0-9A-Za-z.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9A-Za-z]|\.[0-9])",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9A-Za-z])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"
    r"|(?<![0-9A-Za-z+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,5}(?![0-9A-Za-z])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
}
ENTITY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
MOST_ROUNDS = 40
#: Stands where an entity has no surrogate; this is not expected to occur.
WITHHELD = "[withheld]"


def _kind(entity: Column) -> Column:
    found = F.lit(None).cast("string")
    for kind, pattern in reversed(KINDS.items()):
        found = F.when(entity.rlike(f"^(?:{pattern})$"), kind).otherwise(found)
    return found


def _identity(kind: Column, entity: Column) -> Column:
    """What makes two mentions the same: digits alone, and letters without
    case. A plus sign parts the country code of a phone number from the rest."""
    numbers = F.regexp_replace(entity, "[^0-9A-Za-z]", "")
    abroad = F.regexp_replace(numbers, f"^({_COUNTRY})", "$1+")
    return (
        F.when(kind.isin("email", "secret"), F.lower(entity)).when(kind == "ip", entity)
        .when((kind == "phone") & entity.startswith("+"), abroad).otherwise(numbers)
    )


def _name_words(persons: DataFrame) -> DataFrame:
    """``_at``, ``word`` in upper case, ``kind`` and ``identity`` for each word
    of the names in a document. The first of several words is a given name,
    told apart by gender, and stays one where it stands alone in the document;
    all others are family names."""
    title = lambda gender: F.col("entity").rlike(rf"^(?:(?:{_ALL_TITLES})\.? )*(?:{'|'.join(TITLES[gender])})[. ]")
    common = lambda gender: F.element_at("words", 1).isin(COMMON_NAMES[gender])
    gender = F.when(title("f"), "f").when(title("m"), "m").when(common("f"), "f").when(common("m"), "m").otherwise("n")
    name = F.regexp_replace("entity", f"^(?:{_TITLED})", "")
    words = persons.select("_at", "entity", F.regexp_extract_all(name, F.lit(_NAME), F.lit(0)).alias("words")).filter(F.size("words") > 0)
    each = words.select("_at", gender.alias("gender"), (F.size("words") > 1).alias("full"), F.posexplode("words").alias("place", "word"))
    given = F.min(F.when(F.col("full") & (F.col("place") == 0), F.col("gender")))
    return each.groupBy("_at", F.upper("word").alias("word")).agg(given.alias("given")).select(
        "_at", "word", F.when(F.col("given").isNull(), "family").otherwise("given").alias("kind"),
        F.concat(F.coalesce("given", F.lit("")), F.col("word")).alias("identity"),
    )


def _renamed(text: Column, names: Column, ordinary: bool) -> Column:
    """``text`` with each word that ``names`` holds replaced, in its own case;
    ``ordinary`` words only if asked for."""
    def new(word: Column) -> Column:
        found = F.try_element_at(names, F.upper(word))
        kept = found.isNull() if ordinary else found.isNull() | F.lower(word).isin(ORDINARY)
        return F.when(kept, word).when(word == F.upper(word), found).otherwise(F.initcap(found))

    pairs = F.arrays_zip(F.split(text, _NAME, -1).alias("part"), F.regexp_extract_all(text, F.lit(_NAME), F.lit(0)).alias("word"))
    return F.array_join(F.transform(pairs, lambda x: F.concat(x["part"], F.when(x["word"].isNull(), "").otherwise(new(x["word"])))), "")


def _letters(digits: Column) -> Column:
    return F.translate(digits, "0123456789abcdef", "bdfgklmnprstaeio")


def _numbers(digits: Column) -> Column:
    return F.translate(digits, "abcdef", "273849")


def _pick(values: list[str], digit: Column) -> Column:
    """One of up to 16 values by a hexadecimal digit."""
    at = F.conv(digit, 16, 10).cast("int") % len(values) + 1
    return F.element_at(F.array(*map(F.lit, values)), at)


def _like(pattern: Column, letters: Column, numbers: Column) -> Column:
    """``pattern`` with its letters and digits replaced, place by place."""
    place = lambda source, i: F.substring(source, i % 60 + 1, F.lit(1))
    return F.array_join(
        F.transform(
            F.split(pattern, ""),
            lambda c, i: F.when(c.rlike("[0-9]"), place(numbers, i)).when(c.rlike("[a-z]"), place(letters, i))
            .when(c.rlike("[A-Z]"), F.upper(place(letters, i))).otherwise(c),
        ), "",
    )


def _luhn_digit(body: Column) -> Column:
    """The check digit of a card number given all digits before it."""
    doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
    digits = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return ((10 - F.aggregate(digits, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _iban(country: Column, account: Column) -> Column:
    """An account number with its two check digits."""
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0),
        lambda sum, c: (sum * F.when(c.rlike("[0-9]"), 10).otherwise(100) + value(c)) % 97,
    )
    return F.concat(country, F.lpad((98 - rest).cast("string"), 2, "0"), account)


def _candidate(key: str, turn: int) -> Column:
    """The surrogate identity of ``kind`` and ``identity`` at a given turn."""
    kind, real = F.col("kind"), F.col("identity")
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, real, F.lit(str(turn))), 256)
    letters, numbers = _letters(digest), _numbers(digest)
    n = F.length(real)
    domain = _letters(F.sha2(F.concat(F.lit(f"{key}|"), F.substring_index(real, "@", -1)), 256))
    email = F.concat(_like(F.substring_index(real, "@", 1), letters, numbers), F.substring(letters, 50, turn), F.lit("@"), F.substring(domain, 1, 8), F.lit(".example.com"))
    byte = lambda at: F.conv(F.substring(digest, at, 2), 16, 10).cast("int")
    ip = F.concat_ws(".", byte(1) % 222 + 1, byte(3), byte(5), byte(7) % 254 + 1)
    card = F.concat(F.substring(real, 1, 1), F.substring(numbers, 1, 14))
    # A country code stays; the number after it never starts with 0 or 1.
    country = F.regexp_extract(real, r"^([0-9]+\+)?", 0)
    phone = F.concat(country, F.translate(F.substring(numbers, 1, 1), "01", "58"), F.substring(numbers, 2, 30))

    def syllables(script: str, n: int) -> Column:
        return F.concat(F.lit(""), *[_pick(SYLLABLES[script], F.substring(digest, 2 + i, 1)) for i in range(min(n, 40))])

    def given(script: str) -> Column:
        first = F.substring(digest, 1, 1)
        stem = F.lit(None).cast("string")
        for gender, names in GIVEN_NAMES[script].items():
            stem = F.when(real.startswith(gender), _pick(names, first)).otherwise(stem)
        return F.concat(F.substring(real, 1, 1), F.upper(F.concat(stem, syllables(script, turn))))

    def family(script: str) -> Column:
        return F.upper(syllables(script, 4 + turn))

    def in_script(name) -> Column:
        return F.when(real.rlike(r"\p{IsCyrillic}"), name("cyrillic")).when(real.rlike(r"\p{IsGreek}"), name("greek")).otherwise(name("latin"))

    return (
        F.when(kind == "email", email).when(kind == "ip", ip)
        .when(kind == "secret", F.substring(F.concat(digest, F.reverse(digest)), F.lit(1), n))
        .when(kind == "card", F.concat(card, _luhn_digit(card)))
        .when(kind == "iban", _iban(F.substring(real, 1, 2), _like(F.expr("substring(identity, 5)"), letters, numbers)))
        .when(kind == "given", in_script(given))
        .when(kind == "family", in_script(family))
        .otherwise(F.substring(phone, F.lit(1), n))
    )


def _distinct_surrogates(known: DataFrame, key: str) -> DataFrame:
    """``kind``, ``identity`` and ``surrogate``, all surrogates distinct within
    a kind and none a real identity."""
    left, settled = known, []
    for turn in range(MOST_ROUNDS):
        drawn = left.withColumn("surrogate", _candidate(key, turn))
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("identity"))
        taken = reduce(DataFrame.unionByName, [known.select("kind", F.col("identity").alias("surrogate")), *(s.select("kind", "surrogate") for s in settled)])
        settled.append(stored(first.join(taken, ["kind", "surrogate"], "left_anti"), "surrogates"))
        left = stored(left.join(settled[-1], ["kind", "identity"], "left_anti"), "surrogates")
        if left.isEmpty():
            return reduce(DataFrame.unionByName, settled)
    raise RuntimeError(f"no distinct surrogates left after {MOST_ROUNDS} turns")


def _in_format(kind: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate written as the entity was."""
    place = lambda i: F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^0-9A-Za-z]", ""))
    plain = F.regexp_replace(surrogate, r"\+", "")
    numbers = F.array_join(
        F.transform(F.split(entity, ""), lambda c, i: F.when(~c.rlike("[0-9A-Za-z]"), c).otherwise(F.substring(plain, place(i), F.lit(1)))), "",
    )

    def same_case(at: int) -> Column:
        """The part of an address before or after the @, with its capitals."""
        real, new = (F.substring_index(c, "@", at) for c in (entity, surrogate))
        return F.array_join(F.transform(F.split(new, ""), lambda c, i: F.when(F.substring(real, i + 1, F.lit(1)).rlike("[A-Z]"), F.upper(c)).otherwise(c)), "")

    shouted = (entity == F.upper(entity)) & entity.rlike("[A-Z]")
    return (
        F.when(kind.isin("secret", "email") & shouted, F.upper(surrogate)).when(kind.isin("secret", "ip"), surrogate)
        .when(kind == "email", F.concat(same_case(1), F.lit("@"), same_case(-1))).otherwise(numbers)
    )


def secret_key() -> str:
    """The key that ``SURROGATE_KEY`` holds, or else a new secret that nobody
    keeps: such surrogates cannot be computed again, nor matched with those of
    another run."""
    return os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every detected entity in ``text_col`` replaced.

    ``key`` is the secret that surrogates derive from; an empty one raises an
    error. All columns and rows stay, repeated and null ids included; null and
    empty texts are unchanged. Columns may have any names. An empty table gives
    no rows. Initials stay, and so do persons named without a title, an
    introduction or a common given name.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    # Rows meet their surrogates by id and text, so that many rows with a null
    # or repeated id do not end up in one task.
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row") if len(docs.columns) > 1 else F.lit(None).alias("row"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
        F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`")).alias("_key"),
    )
    text = F.col("text")
    mentions = rows.select(F.col("_key").alias("_at"), F.explode(F.array_distinct(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))).alias("entity"))
    kind = _kind(F.col("entity"))
    mentions = stored(mentions.withColumn("kind", kind).withColumn("identity", _identity(F.col("kind"), F.col("entity"))), "mentions")
    others = mentions.filter("kind <> 'person'")
    words = stored(_name_words(mentions.filter("kind = 'person'")), "names")
    known = others.select("kind", "identity").unionByName(words.select("kind", "identity")).distinct()
    surrogates = _distinct_surrogates(stored(known, "identities"), key)
    new_name = F.when(F.col("kind") == "given", F.expr("substring(surrogate, 2)")).otherwise(F.col("surrogate"))
    written = others.select("_at", "kind", "identity", "entity").unionByName(words.withColumnRenamed("word", "entity")).join(surrogates, ["kind", "identity"])
    is_name = F.col("kind").isin("given", "family")
    value = F.when(is_name, new_name).otherwise(_in_format(F.col("kind"), F.col("entity"), F.col("surrogate")))
    pairs = lambda wanted: F.map_from_entries(F.collect_set(F.when(wanted, F.struct("entity", value.alias("value")))))
    found = written.groupBy("_at").agg(pairs(~is_name).alias("_surrogates"), pairs(is_name).alias("_names"))
    parts, hits = F.split(text, ENTITY, -1), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))
    renamed = lambda part, ordinary: F.when(F.size("_names") > 0, _renamed(part, F.col("_names"), ordinary)).otherwise(part)
    titled = lambda hit: hit.rlike(f"^(?:{KINDS['person']})$")
    joined = F.array_join(
        F.transform(
            F.arrays_zip(parts.alias("part"), hits.alias("hit")),
            lambda x: F.concat(
                renamed(x["part"], False),
                F.when(x["hit"].isNull(), "").otherwise(
                    F.coalesce(F.try_element_at("_surrogates", x["hit"]), F.when(titled(x["hit"]), renamed(x["hit"], True)), F.lit(WITHHELD))),
            ),
        ), "",
    )
    clean = F.when(F.col("_surrogates").isNull(), text).otherwise(joined)
    return rows.join(found, F.col("_key") == F.col("_at"), "left").select(
        *[(clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    )


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return replace_personal_data(read_table(spark, data_dir, "documents"), key or secret_key()).select("doc_id", "text")
