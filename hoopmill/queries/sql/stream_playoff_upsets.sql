SELECT * FROM {build_playoff_upsets}
