"""Jobs: each reads the landed tables under a root folder and runs one report or sync."""
