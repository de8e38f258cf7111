"""Writers: dated reports, corrected snapshots and change sets."""
