"""Entity resolution for players and venues across teams, spelling variants and renames."""
