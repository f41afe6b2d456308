"""Person and street name lexicons shared by the PII detector and the surrogate generator."""

import re
from collections.abc import Iterable

# Common given names by script and gender. A name is only replaced by another from the same list.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma"
        " Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret"
        " Maria Marie Mary Monika Nancy Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan"
    ).split(),
    ("latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Edward Felix George Hans Henry Jacques"
        " James Javier John Joseph Juan Kevin Klaus Louis Luis Manuel Matthew Michael Miguel"
        " Nicolas Oliver Paul Pedro Peter Pierre Richard Robert Stefan Thomas William Wolfgang"
    ).split(),
    ("cyrillic", "female"): (
        "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна"
    ).split(),
    ("cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей"
    ).split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

GIVEN_NAME_SET = frozenset(
    name.lower() for group_names in GIVEN_NAMES.values() for name in group_names
)

# Titles that precede a name, mapped to the gender they imply, if any.
TITLES = {
    **dict.fromkeys("Frau Madame Miss Mme Mrs Ms Señora Sra".split(), "female"),
    **dict.fromkeys("Herr Herrn Monsieur Mr Señor Sr".split(), "male"),
    **dict.fromkeys("Dr President Prof Professor Senator".split()),
}

# Greetings precede the recipient's name in a letter; closings precede the sender's.
GREETINGS = (
    "Bonjour Cher Chère Dear Estimada Estimado Hallo Hello Hi Hola Liebe Lieber".split()
)
CLOSINGS = "atentamente cheers cordialement grüße grüßen regards saludos sincerely wishes".split()

# Stop words that often start a sentence but are not part of a name. Word frequencies would rule
# out most of them in a large corpus, but a small corpus has too few occurrences.
COMMON_WORDS = (
    "about after all also although and are as at because before but by did for from had has have he"
    " her here his how however if in is it its later meanwhile my not now of on or our please she"
    " since that the their then there these they this those to today tomorrow until was we were"
    " what when where which while who why with yesterday you your"
    " ask call contact meet see thank visit"
    " am das dem den der die ein eine einem einen einer im mit und vom zum zur"
    " au ce cette et la le les un une el en las una"
    " monday tuesday wednesday thursday friday saturday sunday"
    " colleagues customer everyone friends madam reader sir team world"
).split()

# Words that mark a capitalised phrase as a place, organisation or document rather than a person.
NON_PERSON_WORDS = (
    "Act Agreement Airport Award Bank City College Company Corp Council County Court Department"
    " East Foundation Group Hospital Hotel Inc Institute Island Lake Licence License Los Ltd"
    " Ministry Mount Museum National New North Policy Prize Project Republic River Saint San School"
    " Software South Square Station Treaty Union United University"
).split()

# Particles that appear between the parts of a person's name or before a street name.
PARTICLES = "bin da de del den der des di du la las le los van von".split()

# Street types: suffixes in English and German addresses, prefixes in French and Spanish
# addresses.
STREET_TYPES = "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street".split()
GERMAN_STREET_TYPES = "allee gasse platz str. strasse straße weg".split()
FRENCH_STREET_TYPES = "allée avenue boulevard chemin impasse quai rue".split()
SPANISH_STREET_TYPES = "Avenida Calle Camino Paseo Plaza".split()

# Gendered suffixes of Russian and Greek surnames, preserved in surrogates.
SURNAME_ENDINGS = "ова ева ина ская ов ев ин ский ος ου ης ας".split()

# Final vowels (Latin, Cyrillic and Greek) that suggest a name's gender, preserved in surrogates.
GENDERED_VOWELS = "aeoаяαη"

# The (vowels, consonants) used to generate surrogates, by Unicode script name.
LETTERS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvz"),
    "CYRILLIC": ("аеиоуыя", "бвгдзклмнпрстфхш"),
    "GREEK": ("αεηιουω", "βγδζθκλμνπρτφχ"),
}
# Final letters for generated names, by script: (female names, all other names).
LAST_LETTERS = {
    "LATIN": ("a", "dlmnrst"),
    "CYRILLIC": ("ая", "длмнрст"),
    "GREEK": ("αη", "λμνρτ"),
}


def regex_alternation(words: Iterable[str]) -> str:
    """Return a non-capturing regex group that matches any of the words."""
    return f"(?:{'|'.join(map(re.escape, sorted(words, reverse=True)))})"
