-- insert_ignore: published members with the feed's new names appended.
{extended_members}
