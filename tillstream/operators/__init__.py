"""DataFrame-to-DataFrame operators over decoded payments, lines and offsets."""
