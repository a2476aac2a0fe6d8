"""Replace personal data by keyed surrogates of the same kind.

E-mail addresses, phone numbers, card and account numbers, IP addresses,
identity numbers, access keys, secrets and titled names are found by one
pattern. Every distinct entity of the corpus gets one surrogate, derived from a
secret key and the entity's canonical form, so that the same person or number
reads the same wherever it occurs. Digits stay digits, letters keep their case
and script, punctuation stays; names keep the gender that their titles show.
Where a text names somebody with a title, the words of that name are replaced
wherever else they stand in it.

Collision checks keep entities apart: a surrogate that two entities share, or
that is itself an entity of the corpus, is drawn again until none is left.
Documents without personal data pass through unchanged and are never shuffled.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import materialize

MALE_TITLES = ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Signor", "г-н", "господин", "κύριος"]
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "г-жа", "госпожа", "κυρία"]
OTHER_TITLES = ["Dr", "Prof"]
TITLES = "|".join(MALE_TITLES + FEMALE_TITLES + OTHER_TITLES)
TITLED = rf"(?:(?:{TITLES})\.? ){{1,8}}"  # also several, as in Herr Dr.
# Small words inside a name, and a name's words: initials and capitalised words. A single letter
# without a dot is an initial if another word of the name follows.
PARTICLES = r"(?:(?:af|al|av|bin|da|das|de|dei|del|della|den|der|di|do|dos|du|el|ibn|la|le|ten|ter|van|vom|von|zu|zum|zur) ){0,3}"
NAME_WORD = r"\p{Lu}(?:[\p{L}\p{M}’'-]+|\.|(?= \p{Lu}))"
# A word of a name by itself, without the ending of a genitive.
REST_OF_WORD = r"[\p{L}\p{M}-]*+(?:[’'](?!s(?!\p{L}))\p{L}[\p{L}\p{M}-]*+)*+"

# Kinds of entities, in the order in which they are tried at a place of the text.
KINDS = {
    "email": r"(?<![\w.+-])[\p{L}\p{N}_.+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+)++",
    "secret": r"(?<![\p{L}\p{N}])(?:AKIA|ASIA)[0-9A-Z]{16}(?![0-9A-Za-z])"
              r"|(?<=(?i:password|passwd|secret|token|api_key|apikey)\s{0,2}[=:]\s{0,2}[\"']?)[^\s\"'=:]{6,}+[^\s\"']*+",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "number": r"(?<![\p{L}\p{N}.+])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\p{N}])"
              r"|(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "phone": r"(?<![\p{L}\p{N}])\+\d{1,3}(?:[ ./-]?\(?\d{1,5}\)?){2,6}(?![\p{L}\p{N}]|\.\d)"
             r"|(?<![\w.-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w])",
    "name": rf"(?<![\p{{L}}\p{{N}}]){TITLED}{PARTICLES}{NAME_WORD}(?:(?: {PARTICLES}|(?<=\.)-?){NAME_WORD})*+",
}
SAME_LENGTH_DRAWS = 4
ANY = "|".join(f"(?:{p})" for p in KINDS.values())
# In a text with a titled name every capitalised word may mention that name again.
MENTION = rf"(?<![\p{{L}}\p{{N}}])\p{{Lu}}{REST_OF_WORD}"
ANY_OR_MENTION = f"{ANY}|{MENTION}"
# A text with neither of these holds no entity: two cheap tests before the full pattern.
LIKELY_CHARACTERS = "[0-9@=:]"
LIKELY_NAME = rf"(?=[{''.join(sorted({t[0] for t in TITLES.split('|')}))}])(?:{TITLES})\.? {PARTICLES}\p{{Lu}}"

LOWER_LATIN, LOWER_GREEK, LOWER_CYRILLIC = "abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя"
SCRIPTS = {  # letters of a script: consonants and vowels of invented names, endings by gender
    "cyrillic": (r"\p{IsCyrillic}", "бвгдзклмнпрст", "аеиоу", {"male": "ов", "female": "ова", "": "енко"}),
    "greek": (r"\p{IsGreek}", "βγδκλμνπρστφχ", "αειου", {"male": "ος", "female": "α", "": "ου"}),
    "latin": (r"\p{L}", "bdfgklmnprstv", "aeiou", {"male": "on", "female": "ina", "": "er"}),
}


def _draw(hex_digits: Column, place: Column, choices: int) -> Column:
    """A number below ``choices`` from three hexadecimal digits at a place of a hash."""
    return F.conv(F.substr(hex_digits, place % 60 + 1, F.lit(3)), 16, 10).cast("int") % choices


def _same_shape(entity: Column, seed: Column, hexadecimal: Column | None = None, one_spelling: bool = False) -> Column:
    """Replace each digit and letter by another one of the same class, case and script.

    The draw depends on how many digits and letters stand before, so another
    punctuation of the same entity gives the same digits and letters. With
    ``one_spelling`` it depends on the place alone, which long entities need:
    counting takes time that grows with the square of their length. Where
    ``hexadecimal`` holds, letters stay below g; it must be a stored column, as
    it is looked at for every letter.
    """
    hexadecimal = F.lit(False) if hexadecimal is None else hexadecimal

    def swap(char: Column, index: Column) -> Column:
        place = index if one_spelling else F.length(F.regexp_replace(F.substr(entity, F.lit(1), index), r"[^\p{L}\p{N}]", ""))
        # One more hash for every 20 characters keeps long entities from repeating themselves.
        digits = F.sha2(F.concat_ws("|", seed, F.floor(place / 20).cast("string")), 256)
        pick = lambda letters: F.substr(F.lit(letters), _draw(digits, place * 3, len(letters)) + 1, F.lit(1))
        return (F.when(char.rlike("[0-9]"), pick("0123456789"))
                .when(char.rlike("[a-z]"), F.when(hexadecimal, pick("abcdef")).otherwise(pick(LOWER_LATIN))).when(char.rlike("[A-Z]"), pick(LOWER_LATIN.upper()))
                .when(char.rlike(r"\p{IsCyrillic}"), F.when(F.upper(char) == char, F.upper(pick(LOWER_CYRILLIC))).otherwise(pick(LOWER_CYRILLIC)))
                .when(char.rlike(r"\p{IsGreek}"), F.when(F.upper(char) == char, F.upper(pick(LOWER_GREEK))).otherwise(pick(LOWER_GREEK)))
                .when(char.rlike(r"\p{L}"), F.when(F.upper(char) == char, F.upper(pick(LOWER_LATIN))).otherwise(pick(LOWER_LATIN)))
                .otherwise(char))

    return F.array_join(F.transform(F.split(entity, ""), swap), "")


def _invented_name(original: Column, gender: Column, seed: Column) -> Column:
    """A pronounceable name in the script of ``original`` with an ending for the gender."""
    digits = F.sha2(seed, 256)
    result = None
    for pattern, consonants, vowels, endings in SCRIPTS.values():
        syllables = [F.substr(F.lit(letters), _draw(digits, F.lit(3 * i), len(letters)) + 1, F.lit(1))
                     for i, letters in enumerate([consonants, vowels] * 3 + [consonants])]
        ending = F.when(gender == "male", endings["male"]).when(gender == "female", endings["female"]).otherwise(endings[""])
        name = F.initcap(F.concat(*syllables, ending))
        result = F.when(original.rlike(f"^{pattern}"), name) if result is None else result.when(original.rlike(f"^{pattern}"), name)
    return F.coalesce(result, original)


def _other_letters(text: Column, key: str) -> Column:
    """Replace each letter by another one of its script and case; different letters stay different.

    The key puts the letters into a circle, in which each becomes the next.
    Letters with accents stay.
    """
    letters = others = ""
    for alphabet in (LOWER_LATIN, LOWER_GREEK.replace("ς", ""), LOWER_CYRILLIC):
        circle = sorted(alphabet, key=lambda letter: hashlib.sha256(f"{key}|{letter}".encode()).digest())
        following = circle[1:] + circle[:1]
        letters += "".join(circle) + "".join(circle).upper()
        others += "".join(following) + "".join(following).upper()
    return F.translate(text, letters, others)


def _surrogate(kind: Column, gender: Column, form: Column, seed: Column, attempt: Column, hexadecimal: Column, key: str) -> Column:
    """The surrogate drawn with ``seed``. Where so many entities share a short form that draws keep
    clashing, each attempt after ``SAME_LENGTH_DRAWS`` adds a character."""
    octet = lambda i: (_draw(F.sha2(seed, 256), F.lit(3 * i), 254) + 1).cast("string")
    # The country code of a phone number and of an account stays, and so does the mark of an access key.
    prefix = (F.when(kind == "phone", F.regexp_extract(form, r"^\+\d{1,3}(?=[ ./(-])", 0)).when(kind == "account", F.substring(form, 1, 2))
              .when(kind == "secret", F.regexp_extract(form, "^A[KS]IA(?=[0-9A-Z]{16}$)", 0)).otherwise(""))
    rest = F.substr(form, F.length(prefix) + 1)
    more = F.greatest(attempt - SAME_LENGTH_DRAWS, F.lit(0))
    longer = lambda char: _same_shape(F.repeat(char, more), seed)
    return (F.when(kind == "ip", F.concat_ws(".", *map(octet, range(4))))
            .when(kind == "domain", F.concat(F.lit("host"), F.substring(F.sha2(seed, 256), 1, 10), F.lit(".example.org")))
            .when(kind == "name", F.concat(_invented_name(form, gender, seed), longer(F.lower(F.substring(form, 1, 1)))))
            .when(kind == "secret", F.concat(prefix, _same_shape(rest, seed, hexadecimal, one_spelling=True), longer(F.lit("0"))))
            .when((kind == "initial") & (_other_letters(form, key) != form), _other_letters(form, key))
            .otherwise(F.concat(prefix, _same_shape(rest, seed, hexadecimal), longer(F.lit("0")))))


def _piece(kind: str, text: Column, canon: Column | None = None, gender: Column | None = None) -> Column:
    return F.struct(F.lit(kind).alias("kind"), (F.lit("") if gender is None else gender).alias("gender"), text.alias("text"),
                    F.coalesce(canon if canon is not None else text, F.lit("")).alias("canon"))


def _parts(entity: Column) -> Column:
    """Cut an entity into the pieces that are replaced each on their own, with kind, gender and canonical form.

    Names are cut into their words and addresses at the ``@``, so that a first
    name, a surname or a mail host reads the same wherever it occurs. The last
    word of a name is the surname, which has no gender.
    """
    piece = _piece
    whole = {k: entity.rlike(f"^(?:{KINDS[k]})$") for k in ("email", "ip", "account", "number", "phone", "name")}
    local, host = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    title = F.regexp_extract(entity, f"^{TITLED}", 0)
    words = F.regexp_extract_all(F.substr(entity, F.length(title) + 1), F.lit(rf"\p{{L}}{REST_OF_WORD}|[^\p{{L}}]+"), F.lit(0))
    titled = lambda titles: title.rlike(rf"(?:^| )(?:{'|'.join(titles)})\.? ")
    gender = F.when(titled(MALE_TITLES), "male").when(titled(FEMALE_TITLES), "female").otherwise("")
    name = F.transform(words, lambda word, i: F.when(word.rlike(r"^\p{Lu}\p{M}*$"), piece("initial", word, F.lower(word)))
                       .when(word.rlike(r"^\p{Lu}"), piece("name", word, F.lower(word), F.when(i < F.size(words) - 1, gender).otherwise("")))
                       .otherwise(piece("", word)))
    digits = F.regexp_replace(entity, r"[^0-9A-Z]", "")
    return (F.when(whole["email"], F.array(piece("email", local, F.lower(entity)), piece("", F.lit("@")), piece("domain", host, F.lower(host))))
            .when(whole["name"], F.concat(F.array(piece("", title)), name))
            .when(whole["ip"], F.array(piece("ip", entity)))
            .when(whole["phone"], F.array(piece("phone", entity, digits)))
            .when(whole["account"], F.array(piece("account", entity, digits)))
            .when(whole["number"], F.array(piece("number", entity, digits)))
            .otherwise(F.array(piece("secret", entity))))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """One surrogate for each distinct ``kind, canon, text`` of ``entities``, which also have a ``gender``.

    Spellings of one canonical form (a phone number with and without dashes)
    share their seed and so their digits. A name has the gender that most of its
    titles show. Returns the columns and ``surrogate``.
    """
    columns = ["kind", "canon", "text"]
    genders = entities.groupBy("kind", "canon").agg(F.coalesce(F.mode(F.nullif("gender", F.lit("")), True), F.lit("")).alias("gender"))
    distinct = materialize(entities.select(*columns).distinct().join(genders, ["kind", "canon"])
                           .withColumn("hexadecimal", F.col("text").rlike("^[0-9a-f]+$")), "entities")
    bare = lambda c: F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}.]", ""))
    taken = distinct.select(F.col("kind").alias("_kind"), bare(F.col("text")).alias("_bare")).distinct()
    attempts = distinct.select("kind", "canon").distinct().withColumn("attempt", F.lit(0))
    while True:
        # Hashed before the join, so that a long entity is not hashed again for each of its characters.
        seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "canon", F.col("attempt").cast("string")), 256)
        drawn = materialize(distinct.join(attempts.withColumn("seed", seed), ["kind", "canon"])
                            .withColumn("surrogate", _surrogate(F.col("kind"), F.col("gender"), F.col("text"), F.col("seed"), F.col("attempt"), F.col("hexadecimal"), key))
                            .withColumn("bare", bare(F.col("surrogate"))), "surrogates")
        # Of the entities that share a surrogate, the first by canonical form keeps it.
        first = drawn.groupBy("kind", "bare").agg(F.min("canon").alias("owner"))
        clashes = materialize(
            drawn.where("kind != 'initial'")  # the circle of letters keeps initials apart
            .join(first, ["kind", "bare"]).join(taken, (F.col("kind") == F.col("_kind")) & (F.col("bare") == F.col("_bare")), "left")
            .where((F.col("canon") != F.col("owner")) | F.col("_bare").isNotNull())
            .select("kind", "canon").distinct().withColumn("again", F.lit(1)), "clashes")
        if clashes.isEmpty():
            return drawn.select(*columns, "surrogate")
        attempts = (drawn.select("kind", "canon", "attempt").distinct().join(clashes, ["kind", "canon"], "left")
                    .select("kind", "canon", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The rows of ``docs`` with surrogates for the personal data in ``text``; all columns stay.

    A null or empty text stays as it is; equal texts stay equal. ``key`` is the
    secret from which surrogates derive: with another key they all differ.
    """
    has_name = F.col("text").rlike(LIKELY_NAME)
    likely = F.coalesce(F.col("text").rlike(LIKELY_CHARACTERS) | has_name, F.lit(False))
    either = lambda cut: F.when(has_name, cut(ANY_OR_MENTION)).otherwise(cut(ANY))
    # Entities belong to the text, not to the row, so that copies of a text are looked up once.
    found = materialize(
        docs.where(likely).select(F.sha2("text", 256).alias("digest"), either(lambda p: F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias("found"))
        .where(F.size("found") > 0).dropDuplicates(["digest"])
        .select("digest", F.posexplode("found").alias("place", "entity"))
        .withColumn("mention", F.col("entity").rlike(rf"^{MENTION}$"))
        .withColumn("parts", F.when(~F.col("mention"), _parts(F.col("entity"))).otherwise(F.array(_piece("name", F.col("entity"), F.lower("entity")))))
        .select("digest", "place", "mention", F.posexplode("parts").alias("part", "piece")).select("digest", "place", "mention", "part", "piece.*"), "found")
    named = found.where("kind = 'name' and not mention").select("digest", "canon").distinct().withColumn("named", F.lit(True))
    # A capitalised word that is no word of a titled name in its text stays.
    found = materialize(found.join(named, ["digest", "canon"], "left")
                        .withColumn("kind", F.when(F.col("mention") & F.col("named").isNull(), "").otherwise(F.col("kind"))).drop("named"), "entities")
    private = found.where("kind != ''")
    table = surrogate_table(private, key)
    pieces = (private.join(table, ["kind", "canon", "text"]).select("digest", "place", "part", "surrogate")
              .unionByName(found.where("kind = ''").select("digest", "place", "part", F.col("text").alias("surrogate"))))
    in_order = lambda *columns: F.array_sort(F.collect_list(F.struct(*columns)))
    # What stands at each place of a text, then all places in order.
    places = pieces.groupBy("digest", "place").agg(F.array_join(F.transform(in_order("part", "surrogate"), lambda p: p["surrogate"]), "").alias("written"))
    news = places.groupBy(F.col("digest").alias("_digest")).agg(in_order("place", "written").alias("_written"))
    joined = F.array_join(F.transform(either(lambda p: F.split("text", p, -1)), lambda between, i: F.concat(
        between, F.coalesce(F.get("_written", i)["written"], F.lit("")))), "")
    changed = (docs.where(likely).join(news, F.sha2("text", 256) == F.col("_digest"), "left")
               .withColumn("text", F.when(F.col("_digest").isNull(), F.col("text")).otherwise(joined)))
    return docs.where(~likely).unionByName(changed.drop("_digest", "_written"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the session's setting ``spark.blotter.surrogateKey``; without it, a new one for each run."""
    return spark.conf.get("spark.blotter.surrogateKey", None) or secrets.token_hex(32)


def private_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data."""
    return replace_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"), surrogate_key(spark))
