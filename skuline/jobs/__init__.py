"""Multi-step jobs: daily refresh, restartable history replay, copies, backups and restores."""
