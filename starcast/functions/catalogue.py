"""SQL expressions that parse movie titles and genres strings. Text is never trimmed or case-folded."""


def release_year(title: str = "title") -> str:
    """Extract the year from a title ending in four ASCII digits and ')', or null if it doesn't match."""
    suffix = f"right({title}, 5)"
    return (
        f"IF({suffix} RLIKE '^[0-9]{{4}}[)]', try_cast(left({suffix}, 4) AS INT), NULL)"
    )


def split_genres(genres: str = "genres") -> str:
    """Split a pipe-delimited genres string, keeping empty and duplicate elements."""
    return f"split({genres}, '[|]')"


def genre_tags(genres: str = "genres") -> str:
    """Extract the distinct, non-empty tags from a genres string."""
    return f"array_remove(array_distinct({split_genres(genres)}), '')"
