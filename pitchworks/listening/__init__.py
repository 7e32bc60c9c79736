"""The listening star schema and the reports on plays, sessions and the song catalogue."""
