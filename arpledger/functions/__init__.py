"""Column expressions shared by the jobs: byte access, address text and UTC time text."""
