-- select_lyrics_genre: DuckDB twin over the input tables registered as views.
select lyrics, genre from songs where lyrics is not null and genre is not null
