"""Where data comes from and goes to: tables, file-backed topics, index stores."""
