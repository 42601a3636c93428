-- read_songs: DuckDB twin over the input tables registered as views.
select song_id, artist_name, track_name, release_year, genre, lyrics from songs
