"""Cricket reports over the clean layer: matches, innings, players and teams."""
